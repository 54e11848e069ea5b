"""Spark pipelines for daily candles, social sentiment and live trades, from raw feeds to experiments."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers used in tasks by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
