"""Operators that prepare a text corpus for language-model training.

They take a DataFrame with a string column `text` and, where documented, a bigint `doc_id`. Nothing else
in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
