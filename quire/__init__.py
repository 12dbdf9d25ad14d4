"""quire: text retrieval, near-duplicate matching, time-series features and
prompt-table jobs written for Apache Spark.

Python helpers used inside tasks (stemmers, string kernels) are pickled by
value, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
