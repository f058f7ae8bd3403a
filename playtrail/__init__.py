"""Load, geolocate and analyse the event logs of an online game with Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value to ship code with each Python task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
