"""Operators that turn a corpus of documents into training data for language models.

A document table has a long ``doc_id`` and a string ``text``. Any value may be null, and duplicate ids and
rows are allowed. Each operator reads only the columns it names, so extra columns do not affect it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
