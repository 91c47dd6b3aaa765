"""PySpark jobs for text statistics, climate reports and movie recommendations.

The packages are layered in this order:

* ``functions``: column expressions and a few vectorized kernels that run on executors.
* ``storage``: scratch space, stored tables and text outputs.
* ``operators``: DataFrame-to-DataFrame transformations.
* ``sources``: readers that parse raw files into typed rows.
* ``jobs`` and ``streaming``: jobs that read and write paths, each exposed as a ``cli`` command.
* ``plans``: named queries over a directory of the standard tables.
"""

__version__ = "0.1.0"
