"""Named queries over a directory of Parquet tables, each a function of ``(spark, tables)``.

A query binds a plan, model or job to the tables and the standard report parameters. Queries that write
output use a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the
adjacent ``<NAME>_SQL`` constant is a simple DuckDB reference implementation, and the tests compare the two.
"""
