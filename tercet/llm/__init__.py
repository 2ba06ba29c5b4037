"""Operators that turn a text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text`` columns. Token ids are stored as one binary value
per row, packed as little-endian unsigned 32-bit integers, the format training data loaders read.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value with task closures, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
