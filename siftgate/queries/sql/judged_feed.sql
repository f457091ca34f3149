SELECT *, $verdict_columns FROM ($silver_lenient_typing)
