"""The few steps that run in NumPy, each inside a task and on a bounded piece of its partition."""

import sys

from pyspark import cloudpickle

# The functions travel with each task, so executors need only NumPy and Arrow to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
