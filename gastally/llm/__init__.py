"""Operators that turn crawled documents into training data for language models.

The rest of the library does not depend on this package. See ``README.md`` in this directory for an overview.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
