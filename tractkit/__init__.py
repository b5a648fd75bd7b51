"""tractkit: small-area census features on Spark.

The library turns raw census theme tables, tract polygons and an address
register into typed, model-ready feature tables: silver themes, a wide table,
the gold indicator layer, spatial neighbourhood features (the light and the
diamond layers), a clustered address register and location profiles.

Every job is a function of DataFrames (or of a data folder) that returns a
DataFrame, so Spark's optimizer plans the whole computation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python workers need the Arrow helpers of this package. Shipping them by value
# lets executors run them whether or not the package is installed there.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
