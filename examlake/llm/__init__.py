"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this subpackage. Its code is pickled by value and shipped
with each task, so executors need NumPy, PyArrow and xxhash, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
