"""Batch jobs that read input paths, write output paths and return their results as DataFrames."""
