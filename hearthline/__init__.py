"""Real-estate listing ingestion, market analytics and valuation on Apache Spark."""

import sys

from pyspark import cloudpickle

__version__ = "0.3.0"

# Pickle by value so the few Python helpers used in tasks are serialized with the task. Executors
# need NumPy and PyArrow, but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
