"""Preprocessing of text, conversations and embeddings for language model training.

Nothing else in the library imports this package. Its task code is pickled by value, so executors
need NumPy and PyArrow, plus `tokenizers` for packing, but do not need this library installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
