"""Batch jobs and reports.

Each is a function ``(spark, data_dir, ...) -> DataFrame`` over the input tables in ``data_dir``.
Jobs that persist tables accept a ``store_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
