"""Spark analytics for the telemetry of connected household appliances."""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle by value to ship the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
