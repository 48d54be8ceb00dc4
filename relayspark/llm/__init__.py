"""Operators that prepare text for language-model training.

Each module holds one operator with a general interface on DataFrames;
``jobs`` applies them to the tables of a data folder. Nothing else in the
library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks receive these functions by value, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
