"""Booking analytics on Spark: validate and ingest hotel bookings, payments
and guests, keep the audit log, and report on the stored tables.

Functions of this package that run inside tasks travel with the job, so workers
need only Spark, numpy, pandas and pyarrow.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
