"""Text corpus preprocessing for language model training.

Operators take documents as ``(doc_id bigint, text string)``; some also use ``lang`` or ``source``.
Unless an operator documents otherwise, edge cases are handled as follows:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, including duplicates and rows with a null ``doc_id``.
* Extra columns are ignored regardless of name. Functions that filter or rewrite documents
  pass them through unchanged.
* Empty input produces an empty result with the usual schema.

Intermediate results are written to the directory set by ``spark.checkpoint.dir``, so they survive
executor loss. Nothing else in tallyworks depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
