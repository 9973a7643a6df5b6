"""Training-data operators: filtering, deduplication, tokenizing and search over text corpora.

Functions of this package that run inside tasks travel with the task by value,
so executors need numpy and pandas but no installed copy of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
