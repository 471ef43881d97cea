"""Spark jobs for screening, reporting on and forecasting funds and stocks from daily closing prices."""

import sys

from pyspark import cloudpickle

from pricesieve.periods import ALL_TIME, Period
from pricesieve.session import build_session

# Pickle by value so the few functions that run in Python workers don't require this package on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["ALL_TIME", "Period", "build_session"]
