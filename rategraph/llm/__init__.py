"""Operators that prepare large text corpora for training language models."""

import sys

from pyspark import cloudpickle

# functions that run in Python workers travel with their tasks, so executors need not have this package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
