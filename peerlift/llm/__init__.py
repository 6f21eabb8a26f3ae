"""Operators that prepare a text corpus for training language models.

Unless documented otherwise, each operator takes a DataFrame with a ``text`` column and returns every row
with its result columns added. Null text is treated as empty, duplicate rows each get a result, empty
input produces empty output, and an input column with the same name as a result column is replaced.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
