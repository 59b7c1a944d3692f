"""Detect anomalous blockchain addresses and warn their counterparties, using Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the few functions that run in Python workers are serialized with their tasks.
# Executors then need only NumPy and PyArrow, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
