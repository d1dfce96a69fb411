"""Operators that turn a corpus of raw documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Executors get the functions of this package with each task and need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
