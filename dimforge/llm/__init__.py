"""Preparation of text for language-model training: cleaning, near-duplicate search, tokenising.

Everything works on a table of documents with at least ``doc_id`` and ``text``.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run in Python workers; ship them by value, so that
# executors need no copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
