"""Link branches to head offices and parent groups by name, and search the result, on Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so that Python helpers are serialized with each task and executors do not need
# this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
