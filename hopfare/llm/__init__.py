"""Prepare text corpora for training language models: filter, deduplicate, score, shard and pack.

The operators take DataFrames; documents have a ``doc_id`` and a ``text``. :mod:`hopfare.llm.jobs`
applies each to a folder of tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
