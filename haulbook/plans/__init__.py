"""Ready-to-run jobs. Each takes a SparkSession and the location of the input tables, and returns a DataFrame.

Each module has a companion ``*_sql`` module with equivalent DuckDB SQL queries, written independently of
the Spark plans. The tests compare every job's output against its reference query.
"""
