"""Built-in batch jobs.

Jobs on the standard tables take ``(spark, tables_dir)`` and return their result. Jobs that also
write output take an ``output_dir``; if it is omitted, they write to a temporary directory that is
removed when the application ends.

The ``*_SQL`` constants are brute-force reference queries in DuckDB SQL. They serve as
specifications, and the tests compare each job's output against them.
"""
