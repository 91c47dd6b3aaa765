"""Operators take DataFrames and return DataFrames. They do not modify the session configuration.

Most are lazy. Operators that iterate, train models or assign row numbers trigger Spark jobs when
called and materialize their intermediate results in scratch storage.
"""
