"""kestrel: analytics over tables and streams on Spark.

Functions take and return DataFrames; job functions take ``(spark, data_dir)``.
Python code that runs inside tasks (``mapInPandas`` and grouped pandas functions) is
shipped by value with each task, so executors need only PySpark, pandas and NumPy.
"""

import sys

from pyspark import cloudpickle as _cloudpickle

_cloudpickle.register_pickle_by_value(sys.modules[__name__])
