"""Operators that prepare a text corpus for training language models.

Each takes a DataFrame and reads only the columns it specifies. Columns in ``keep`` can have any
name and pass through unchanged, unless an output column of the same name replaces them. Functions
in this package are pickled by value, so executors do not need the library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
