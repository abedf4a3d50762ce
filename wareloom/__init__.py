"""Product catalogue ETL on PySpark: load, join, merge, split and audit catalogue files and feeds."""

import sys

from pyspark import cloudpickle

# Pickle the helpers that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
