"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame and the names of its input columns, and reads only those columns. Functions
that run on executors are pickled by value, so executors need NumPy, pandas and PyArrow but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
