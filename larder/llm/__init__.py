"""Corpus preparation for language model training: scanning, filtering, deduplication, mixing and sharding.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Those that evaluate each text independently are
column functions. Each docstring describes how nulls, empty strings, duplicate rows and extra columns are handled.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
