SELECT $daily_measures FROM ($valid_orders) GROUP BY ALL
