"""Operators that turn raw text, pages, vectors and chats into training data.

Nothing else in the library depends on this package. Its functions are pickled by value, so
executors need numpy, pyarrow, tiktoken and xxhash installed, but not the library itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
