"""Price models for short-stay rental listings, from dirty CSV downloads to scored tables, on Spark."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy, pandas and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
