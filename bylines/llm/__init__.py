"""Prepare crawled text as training data for language models.

Operators take a DataFrame, read only their documented input columns and return only their output columns, so extra
columns cannot cause name collisions. Operators that filter documents return all input columns unchanged.

Helpers that run on executors are pickled by value and shipped with each job. Executors need NumPy, PyArrow, pandas,
xxhash and zstandard installed, but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
