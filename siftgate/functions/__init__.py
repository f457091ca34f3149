"""Column expression helpers. Most return Spark SQL strings, which are composable, storable and need no session."""
