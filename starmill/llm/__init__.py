"""Operators that turn raw text into training data: extract, score, deduplicate, mix and encode.

Nothing else in Starmill imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need Starmill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
