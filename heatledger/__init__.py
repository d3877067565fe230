"""Weather collection, degree days and building energy analytics on Apache Spark."""

import sys

from pyspark import cloudpickle

from heatledger.settings import MissingSettingError, RunSettings
from heatledger.sources.store import Store, open_tables

__all__ = ["MissingSettingError", "RunSettings", "Store", "open_tables"]

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
