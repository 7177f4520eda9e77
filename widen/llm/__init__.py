"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames; `jobs` applies them to whole tables. The
functions that run in tasks travel with the jobs, so executors need no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
