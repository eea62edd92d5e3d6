"""The analyses, one module per topic.  Every function maps typed tables to a lazy DataFrame."""
