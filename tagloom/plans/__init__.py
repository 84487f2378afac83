"""Named queries over a data directory, each a function of ``(spark, data_dir)``.

A data directory contains one ``<name>.parquet`` per table; see ``dataset.Dataset``. Queries write
any output to scratch space. Where a query can be expressed in SQL, the matching ``*_sql`` module
provides a DuckDB reference implementation, and the tests compare the two results.
"""
