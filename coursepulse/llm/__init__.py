"""Operators that prepare text for training language models.

Each module holds one operator as DataFrame functions that take the
documents (or vectors) and return rows; ``reports`` holds the thin jobs
``(spark, source_dir)`` built on them.  Nothing outside this package imports it.
"""
