"""Operators that turn crawled pages and documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Pickle this package's array code by value, so executors need its dependencies but not the package itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
