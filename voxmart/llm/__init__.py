"""Operators that prepare a text corpus for training a language model.

Each takes DataFrames with an integer `doc_id` and a `text` column, unless documented otherwise. `queries`
applies them to a directory of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
