"""Prepare text corpora for training: filtering, deduplication, mixing, sharding and encoding.

Each operator's docstring lists the input columns it expects. When an operator passes other input
columns through, its output columns overwrite any input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
