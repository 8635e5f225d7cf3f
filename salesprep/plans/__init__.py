"""Jobs that process the retail tables.

A job takes a SparkSession and a source folder and returns a DataFrame. Jobs that write tables
also take an ``output`` folder. Each module has a matching ``*_sql`` module with equivalent DuckDB
reference queries, which the tests compare results against.
"""
