"""Operators for preparing language-model training text.

Python steps of this package are shipped to the executors by value, so a
cluster's workers need numpy, pandas and xxhash but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
