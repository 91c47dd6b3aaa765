"""Vectorized kernels for inner loops that would otherwise need one Spark row per iteration.

Each kernel processes a bounded partition of the data, and Spark combines the partial results.
"""

import sys

from pyspark import cloudpickle

# Pickle the kernels by value so that executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
