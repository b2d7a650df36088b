"""PySpark customer behaviour analytics for retail purchases and free-text reviews."""

import sys

from pyspark import cloudpickle

# Serialize task code by value so executors need only this package's dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
