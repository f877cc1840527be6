"""Operators that turn a crawled text corpus into training data for language models.

Nothing else in the library depends on this subpackage. Documents have the columns `doc_id` and
`text`. Each operator reads only its documented columns, so other columns may have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
