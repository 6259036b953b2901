"""Predefined queries over a folder of input tables.

Each function takes a session and that folder, which may be a warehouse, and returns a DataFrame.
Queries that also write files take an ``output_dir``, defaulting to scratch space, and write to a
subfolder named after ``stamp``. A second call with the same stamp resumes the first, and fails if
the tables or the parameters have changed.

Where a query can be expressed in SQL, a constant next to the function holds the DuckDB equivalent,
and the tests compare the two results.
"""
