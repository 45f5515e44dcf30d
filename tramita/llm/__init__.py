"""Operators that turn a large text corpus into training data.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on
this package.
"""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
