"""Skew-resistant query patterns shared by the operators."""

import sys

from pyspark import cloudpickle

# Pickle the helpers by value so that this package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
