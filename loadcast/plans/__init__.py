"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Queries only wire tables to the jobs and reports in other packages. The data directory is read-only: a query
that modifies tables does so in a new store under `spark.checkpoint.dir`. Queries that can be expressed in plain SQL
have a reference implementation in `sql/`, and the tests compare the two.
"""
