"""Batch jobs over a directory of input tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write tables accept an
``output_dir``, which defaults to a new directory in the cluster's shared storage. Each ``*_sql``
module holds the DuckDB reference queries used to test its sibling module.
"""
