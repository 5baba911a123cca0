"""Building energy and emissions analytics on Apache Spark.

The jobs in :mod:`joulebook.plans` read tables from a directory and publish their results. They are
composed of DataFrame functions from the other packages, which work on tables of any size.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
