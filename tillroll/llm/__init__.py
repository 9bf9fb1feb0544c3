"""Operators that prepare text for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need NumPy and PyArrow but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
