"""Operators that prepare text corpora for training language models. The rest of the library does not use them."""

import sys

from pyspark import cloudpickle

# Pickle helpers by value with each task, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
