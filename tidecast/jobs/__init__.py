"""Built-in jobs for the standard tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write output take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. The ``*_sql``
modules provide equivalent DuckDB queries, which the tests use as reference implementations.
"""
