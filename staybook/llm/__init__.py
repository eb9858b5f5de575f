"""Operators for preparing training text: secret scans, tokenizing, language
identification, near-duplicate joins, mixing, scoring and chat formatting.

Functions of this package that run inside tasks travel with the job, so
workers need only Spark, numpy and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
