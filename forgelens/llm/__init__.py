"""Text corpus preprocessing for language model training.

Operators take DataFrames with the columns listed in their docstrings and ignore any others. Added
columns overwrite input columns of the same name. ``queries`` applies each operator to a folder of
tables. Nothing else in forgelens depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need its dependencies but not forgelens itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
