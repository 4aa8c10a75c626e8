"""Text corpus preparation for language model training: filtering, deduplication, scoring, mixing and packing."""

import sys

from pyspark import cloudpickle

# Serialise this package's numpy kernels with their tasks, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
