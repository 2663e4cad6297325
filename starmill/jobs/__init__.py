"""Job entry points. Each job is called as `job(spark, source_dir, ...)` and returns a DataFrame.

`source_dir` contains the raw tables. Jobs publish tables to `warehouse_dir`, and reports look for
tables there before falling back to deriving them from the sources. If a job needs to write and no
`warehouse_dir` is given, it uses a new directory under `spark.checkpoint.dir`.

The `*_sql` module next to each job module contains equivalent reference queries in DuckDB SQL.
The tests compare the job results against those queries.
"""
