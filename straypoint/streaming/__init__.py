"""Structured Streaming jobs.

Each job is a :class:`~straypoint.streaming.job.StreamJob` that accepts any streaming DataFrame
with the required columns. The ``stream_*`` functions backfill a job from a stored table and return
its final output. The ``*_SQL`` constants define the equivalent queries in DuckDB SQL.
"""
