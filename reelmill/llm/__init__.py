"""Operators that turn a corpus of documents, pages and conversations into training data for language models.

Every operator processes texts without truncation and returns an empty result for empty input. Each operator's
docstring describes how it handles nulls, ties, duplicate rows, and name collisions with its output columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this module by value with task closures, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
