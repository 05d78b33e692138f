"""NumPy and Arrow functions that process a partition's batches in Spark's Python workers.

These functions are pickled by value, so the package need not be installed on executors. For that
reason, modules here must not import from the rest of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
