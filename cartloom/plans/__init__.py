"""Predefined queries over the warehouse tables, using the retailer's standard thresholds.

Each query takes a SparkSession and the data directory and returns a DataFrame. Queries that write
results also accept an ``output`` directory, which defaults to a new directory under
``spark.checkpoint.dir``. Where the result can be expressed in SQL, a DuckDB reference query is
defined alongside for independent validation.
"""
