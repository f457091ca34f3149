"""Entry points for running each of the library's jobs and analyses on a folder of input tables.

Each query takes a SparkSession and the folder, and returns a DataFrame. Queries write only to their own scratch
warehouse, so running one never modifies an existing table. The README describes the input tables.

`sql/` holds reference implementations in DuckDB SQL, not designed for scale. The tests compare the two results.
"""
