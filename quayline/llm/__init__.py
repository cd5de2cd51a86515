"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with an integer `doc_id` column and a `text` column. Operators read only
the columns they need, so extra input columns never cause name collisions.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
