"""Built-in queries: functions that take ``(spark, source_dir)`` and return a DataFrame.

Each query runs against a directory of Parquet source tables. Queries that write tables use a new
scratch warehouse and return the data read back from it, so they are independent of each other.
If a query has a SQL equivalent, it is stored in ``sql/`` under the query's name.
"""
