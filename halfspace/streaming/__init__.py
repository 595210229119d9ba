"""Structured Streaming jobs.

Each module has ``start``, which takes a streaming DataFrame and a folder and returns the running
query, and ``read``, which returns the output written so far. The folder stores both the output
and the query's checkpoint, so restarting with the same folder resumes without losing or
duplicating rows.
"""
