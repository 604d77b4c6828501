"""Routines that run inside tasks, on Arrow batches that Spark has already partitioned.

They import nothing from the rest of the library and are pickled by value, so executors need the
third-party packages but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
