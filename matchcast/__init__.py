"""Game forecasting on Spark: from play-by-play feeds to features, models, picks and market overlays."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle by value so the NumPy helpers are serialized with their tasks and executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
