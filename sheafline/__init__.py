"""Harvest analytics and yield modelling as Spark jobs."""

import sys

from pyspark import cloudpickle

# Default stores are versioned, so bump this whenever their layout changes.
__version__ = "0.3.0"

# Pickle library functions by value, so executors only need NumPy and Arrow installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
