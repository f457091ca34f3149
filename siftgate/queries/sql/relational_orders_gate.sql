WITH typed AS (
    SELECT l_orderkey || '-' || l_linenumber AS order_id, o_custkey AS customer_id, o_orderdate AS order_ts,
           upper(r_name) AS region, l_partkey AS product_id, try_cast(trunc(l_quantity) AS INTEGER) AS quantity,
           l_extendedprice / nullif(quantity, 0) AS unit_price,
           coalesce(l_extendedprice * l_discount, 0) AS discount_amount,
           if(l_returnflag = 'R', 'RETURNED', 'SHIPPED') AS status
    FROM lineitem
    LEFT JOIN orders ON l_orderkey = o_orderkey
    LEFT JOIN customer ON o_custkey = c_custkey
    LEFT JOIN nation ON c_nationkey = n_nationkey
    LEFT JOIN region ON n_regionkey = r_regionkey
)
SELECT region, count(*) AS records_checked, count(*) FILTER (quality_status = 'FAIL') AS failure_count,
       sum(if(quality_status = 'PASS', quantity, 0))::BIGINT AS units_sold,
       round(fsum(if(quality_status = 'PASS', order_amount, 0)), 2) AS gross_revenue
FROM (SELECT *, $verdict_columns FROM (SELECT *, $duplicate_flag FROM typed))
GROUP BY region
