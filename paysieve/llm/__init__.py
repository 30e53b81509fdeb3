"""Operators that turn a raw text corpus into training data. The rest of paysieve does not use them."""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need paysieve installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
