"""Structured Streaming jobs over transaction and review feeds.

Every job takes a source folder that receives files over time, a checkpoint folder and an output folder, and
returns the started ``StreamingQuery``.  Restarting a job with the same checkpoint folder resumes where it
stopped: file sinks commit each batch in their metadata log, and ``foreachBatch`` writers overwrite a folder
named after the batch id, so a replayed batch replaces its own output instead of adding to it.
"""
