"""Operators that prepare text corpora for training language models.

Functions that run in Spark's Python workers are sent there whole, so the
executors need this package's dependencies but not the package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
