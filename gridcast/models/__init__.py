import sys

from pyspark import cloudpickle

# Ship this package's code with its tasks, so executors need no copy of the library for it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
