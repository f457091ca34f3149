SELECT *, row_number() OVER (ORDER BY gross_revenue DESC, region) AS report_row FROM ($gold_revenue_by_region)
