"""Text corpus preparation for language model training: extract, filter, deduplicate, mix, pack and shard.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's Python functions by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
