"""Readers that load raw files and stored tables as typed DataFrames."""
