"""Text corpus preparation for language model training.

A corpus is a DataFrame with an integer `doc_id` column and a `text` column. Operators that add
columns overwrite existing columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
