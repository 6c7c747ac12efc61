"""Operators that prepare a text corpus for training a language model.

They take and return DataFrames. A corpus has the columns `doc_id` (bigint) and `text`, and may have
additional columns. `starload.llm.queries` applies each operator to a folder of Parquet tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
