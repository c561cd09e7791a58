"""Sentence-pair similarity on Spark, from raw CSV files to a scored submission."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
