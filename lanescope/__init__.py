"""Spark jobs that measure trade exposure to risk-listed (origin country, good) pairs."""

import sys

from pyspark import cloudpickle

from lanescope.plans.screening import Screening
from lanescope.session import build_session
from lanescope.sources.tables import TableFolder

__all__ = ["Screening", "TableFolder", "build_session"]

# Pickle the NumPy helpers that run inside tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
