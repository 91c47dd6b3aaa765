"""Named queries over a directory of the standard tables, each a function of ``(spark, data_dir)``.

A query binds an operator or a job to its tables and default parameters. For file-based jobs, the
archived rows are staged as input files and the output is written to scratch space. Each module has
a companion ``*_sql`` module with equivalent DuckDB queries, where expressible in SQL, that the
tests use as a reference.
"""
