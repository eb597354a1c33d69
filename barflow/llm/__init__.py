"""Training data preparation for language models: cleaning, deduplication, packing and search.

Operators take DataFrames and read only their documented columns, so extra columns never conflict.
`jobs` applies them to tables in a directory. Nothing else in barflow depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the dependencies but not barflow itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
