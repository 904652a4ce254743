"""Predefined jobs for the standard tables of the asset lakehouse.

Every job takes ``(spark, sf_dir)`` and returns a DataFrame. ``sf_dir`` is a read-only source
directory with one ``<table>.parquet`` per table. Jobs that persist tables, such as a cache, also
accept a target ``lake`` and default to a sandbox if none is given.

Each constant ending in ``_SQL`` is a DuckDB reference query for the job above it and is not
designed to scale. The tests compare each job's output with its reference query.
"""
