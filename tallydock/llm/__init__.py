"""Operators that prepare text and embeddings for language model training. No other part of the library uses them."""

import sys

from pyspark import cloudpickle

# Pickle the array code by value so it ships with each task and this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
