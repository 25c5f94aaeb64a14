"""Named queries. Each takes `(spark, data_dir)` and returns a DataFrame.

`data_dir` contains the tables defined in `termloom.sources.tables`. Queries that persist data write
to a new directory under `spark.checkpoint.dir`; `termloom.jobs` and `termloom.streaming` run the
same logic with a configurable output directory. Each module has a `<module>_sql` counterpart with
an independent reference implementation in DuckDB SQL, and the tests compare their results.
"""
