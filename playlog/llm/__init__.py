"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame of documents with ``doc_id`` and ``text`` columns. Unless stated otherwise:

- null text is treated as empty, and texts are never truncated;
- duplicate rows get no special handling, and empty input gives empty output;
- other columns are ignored, and any that shares a name with an output column is overwritten.

Task code is pickled by value, so executors only need the third-party packages installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
