"""sparkprep: batch and streaming data preparation written as composable Spark DataFrame functions.

Subpackages:

- ``functions``: Column-level helpers (text cleaning, date and number parsing, JSON and nested access).
- ``operators``: DataFrame -> DataFrame building blocks (joins, aggregates, windows, unnesting, text features,
  connected components).
- ``sources``: readers and writers (CSV, JSON, Parquet, JSON Lines output, managed tables).
- ``plans``: the analytic jobs over the catalogue, review, prize, question, recipe and card datasets.
- ``streaming``: Structured Streaming jobs over transaction and review feeds.

Every function takes the caller's ``SparkSession`` or ``DataFrame``; nothing builds a session at import time.
``python -m sparkprep --list`` lists the jobs of ``plans`` and runs one from the command line.
"""

__version__ = "0.1.0"
