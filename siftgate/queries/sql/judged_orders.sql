SELECT *, $verdict_columns, (order_ts AT TIME ZONE 'UTC')::DATE AS order_date
FROM (SELECT *, $duplicate_flag FROM ($typed_orders))
