"""Gradient-boosted classification on Spark with AUC-based early stopping, cross-validation and feature importances."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need NumPy and PyArrow installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
