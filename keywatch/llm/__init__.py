"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Python workers may not have this package on their path, so the functions
# that run there carry its code with them instead of importing it by name.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
