"""Operators that prepare a text corpus for training a language model.

Each takes and returns DataFrames. Unless documented otherwise, an operator returns one row per
input row and preserves the input columns, overwriting any that share a name with an output column.
IDs are integers. See ``README.md`` in this package for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
