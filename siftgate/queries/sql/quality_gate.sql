SELECT *, $verdict_columns FROM ($silver_standardize)
