"""Predefined queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output store their tables and checkpoint in ``work_dir`` and return the data read
back from it. Rerunning with the same ``work_dir`` resumes the previous run; omitting it starts from
scratch in a new directory. Each query needs its own ``work_dir``.

Each constant ending in ``_SQL`` is the DuckDB reference implementation of the preceding query under
the default rules. The tests compare the two results.
"""
