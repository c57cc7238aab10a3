"""Profile, model and explain large tables with imbalanced classes on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy kernels are serialized with their tasks and executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
