"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its operators follow three conventions:

- Input column names are passed as arguments, and other columns do not affect the result. An
  output column overwrites any existing column with the same name.
- Null text is treated as an empty string, and input text is never truncated.
- Intermediate tables are materialized to the cluster's shared storage, so losing an executor
  only requires rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task code and models by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
