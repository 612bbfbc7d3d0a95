"""Operators that prepare a corpus for training language models.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and follow these
conventions:

* Each returns the input rows with its output columns added. An input column of the same name is
  overwritten; all others pass through unchanged. Empty input produces an empty result.
* "Earlier" means a smaller ``doc_id``, with null IDs sorted last.
* Rows with the same ID and text are one document: they get the same result and do not count as
  duplicates of each other. Rows that share only the ID are separate documents.
* Texts are never truncated, regardless of length.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
