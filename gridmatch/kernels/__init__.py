"""The few Python routines that run on executors, on batches partitioned by Spark.

They are pickled by value and shipped with each task, so executors need numpy, pandas and pyarrow
but not this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
