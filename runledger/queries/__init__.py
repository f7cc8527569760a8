"""Entry points for all jobs and analyses. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables under their standard names and is treated as read-only. Queries
that write output use a new directory under ``spark.checkpoint.dir`` and read their result back from it.

Each module has a companion ``*_sql`` module with equivalent queries in plain DuckDB SQL. The tests
validate the Spark results against these reference queries.
"""
