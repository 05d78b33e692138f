"""NumPy and Arrow code that runs on size-bounded batches in Spark's Python workers.

These functions are pickled by value, so executors do not need the library installed. For that
reason, the only library imports allowed here are sibling modules and ``undertone.tasks``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
