"""Operators that prepare training text: language, toxicity and quality models,
near-duplicates, mixing, tokenization, vector search, URL lists and chat logs."""

import sys

from pyspark import cloudpickle

# The Python functions of this package travel with each job, so executors need
# no installed copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
