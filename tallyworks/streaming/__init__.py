"""Streaming jobs that monitor an input directory and incrementally update stored tables.

Each job stores its checkpoint and tables in one output directory. It commits each micro-batch with
the batch ID as the table version, so it can restart without losing or duplicating data.

Rows are accepted however late they arrive, so no watermark could safely evict entries from a state
store. The tables are therefore the jobs' only state: they are compact Parquet in the shared
directory, and each batch reads or rewrites only part of them.
"""
