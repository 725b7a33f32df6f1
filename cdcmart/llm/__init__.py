"""Prepare a corpus for training language models: scrub, filter, deduplicate, score, shard and pack it.

Operators take a DataFrame of documents with `doc_id` (bigint) and `text` columns. Additional columns
are ignored and may have any name; operators that return documents pass them through unchanged.
Empty input produces an empty result, and texts are always processed in full.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
