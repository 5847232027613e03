"""Keyed running analytics on Spark tables and streams.

The library turns delimited text lines into typed DataFrames, joins tables
with fill values and strategy hints, computes rolling aggregates that emit a
result for every input row, routes rows to named outputs and repeats a step on
each row until it is done.  Word-count, sales and cab-trip analyses are built
on top of these pieces in :mod:`rollframe.plans` and, for streams, in
:mod:`rollframe.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python tasks (reducers, folds,
# formatters) travel with the task by value, so executors do not need the
# package installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
