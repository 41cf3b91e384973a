"""ledgerlens: business analytics as lazy Spark DataFrame jobs.

Modules
-------
functions   column expressions (parsing, rounding, ratios, distributions, text)
sources     declared-schema table readers, CSV scans and sinks
operators   reusable DataFrame operators (ordered statistics, tests, quality, time series, models)
plans       the analytics jobs, one module per business domain
streaming   incremental loads built on Structured Streaming
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions of this package that run inside Python UDFs travel with the task, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
