"""Reusable relational building blocks and data checks."""
