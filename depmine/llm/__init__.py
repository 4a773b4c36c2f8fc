"""Operators that prepare a text corpus for training language models. See README.md in this directory.

Nothing else in the library imports this package. It is pickled by value, so executors do not need it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
