"""Reports and jobs exposed as functions that take `(spark, data_dir)` and return a DataFrame.

`data_dir` is a read-only export with one `<table name>.parquet` per table. Jobs that write use a
scratch warehouse in the session's shared directory and return the rows they wrote, with a fixed
run timestamp so that results are reproducible.

Each module has a matching `*_sql` module with equivalent DuckDB SQL, used as a reference in tests.
"""
