SELECT dataset, row_count, amount FROM ($layer_totals) WHERE dataset <> 'quality/schema_checks'
