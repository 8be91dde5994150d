"""Prepare text corpora for training language models: clean, deduplicate, mix and tokenize.

The operators take a DataFrame of documents with ``doc_id`` and ``text`` columns. Null text is
treated as empty, and other columns are ignored regardless of their names. Rows with the same id
and text are duplicates of a single document. Null ids sort last.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
