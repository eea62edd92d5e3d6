"""Structured Streaming jobs over the click log.

The click log is read as an unbounded stream of Parquet files landing in
a folder.  Progress lives in a checkpoint under the session's
``spark.checkpoint.dir``; results live under the table-store root.
"""
