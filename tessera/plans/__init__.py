"""End-to-end jobs. Each public job is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding one Parquet dataset per raw table. Jobs that
persist results write below :func:`tessera.session.output_dir` and return the
reloaded rows. SQL constants beside a job state its result for DuckDB over the
same tables (views named like the tables) and serve as test oracles.
"""
