"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this subpackage. Unless documented otherwise, each operator
returns one row per input row, including duplicates, treats null text as an empty string, and
overwrites input columns that have the same name as an output column.

Task code is pickled by value, so executors need the third-party dependencies but not
this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
