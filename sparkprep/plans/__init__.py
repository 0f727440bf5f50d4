"""Analytic jobs over the catalogue, review, prize, question, recipe and card datasets.

Each job is a function ``job(spark, data_dir, **params)`` that reads the datasets it needs from ``data_dir``
(``<data_dir>/<name>.parquet``) and returns a lazy DataFrame.  Where the result is fully determined, the job's
module also holds an equivalent DuckDB query (a ``*_SQL`` constant over views named after the datasets) that
tests compare the job with.
"""
