"""Training-data operators: filter, deduplicate, scan, mix, shard and pack text.

Each module holds one operator on a table of documents (or vectors) and, last
in the file, the job that applies it to a folder of tables.

Functions that run in Python workers travel with the tasks, so this package
need not be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
