"""Array kernels for inner loops that would otherwise need one Spark row per word or bit.

Each kernel processes one bounded batch of a Spark partition, and Spark combines the results.
"""
