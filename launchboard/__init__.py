"""Launchboard: video-game release analytics on Apache Spark.

Builds a release calendar, rankings and a digest from daily snapshots of a paginated catalog API.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
