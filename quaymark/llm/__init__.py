"""Text corpus preparation for language model training: filtering, deduplication, mixing and packing."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
