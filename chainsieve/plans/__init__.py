"""Batch jobs: each reads its inputs, applies operators, writes its outputs and returns its result.

``data_dir`` is a folder with one ``<table>.parquet`` file or folder per source table. If ``output_dir`` is
omitted, a job writes to a temporary folder under ``spark.checkpoint.dir``. Each ``*_sql`` module contains DuckDB
reference queries for the corresponding job module, which the tests compare against the job output.
"""
