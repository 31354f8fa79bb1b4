"""Operators that prepare text for training language models, one module each."""

import sys

from pyspark import cloudpickle

# Functions that run on executors travel with the job, so workers don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
