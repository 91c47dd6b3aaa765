"""Scratch space, stored tables and text outputs on any file system that Spark can access."""
