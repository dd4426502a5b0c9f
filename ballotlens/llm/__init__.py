"""Operators that prepare text corpora for language-model training.

Each module holds one operator; ``jobs`` applies them to the tables of a data
folder. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel with the tasks that run them, so executors
# need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
