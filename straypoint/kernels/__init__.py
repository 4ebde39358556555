"""NumPy helpers that run inside Spark tasks, each on one bounded group of rows.

Vectors are passed as ``(dims, rows)`` arrays, so that each dimension is contiguous in memory.
"""
