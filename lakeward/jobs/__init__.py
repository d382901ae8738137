"""One entry point per query: ``job(spark, tables_dir, ...) -> DataFrame``.

Each job reads the lake tables from ``tables_dir`` (Parquet, one file or
folder per table, named after the table), composes the operators and returns
the result lazily.  Optional keyword parameters have documented defaults.
"""
