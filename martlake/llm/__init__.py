"""Operators that prepare text for training language models.

Functions of this package that run inside tasks travel with them, so executors need the installed
numerical and text libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
