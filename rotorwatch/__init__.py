"""Predictive maintenance for turbine fleets on Apache Spark: from sensor readings to alerts and messages."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialize the NumPy helpers by value with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
