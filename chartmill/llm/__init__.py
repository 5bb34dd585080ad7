"""Prepare text corpora for training language models. Nothing else in chartmill depends on this."""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need chartmill installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
