"""Operators that turn raw documents into training data for language models.

Document operators take any DataFrame with an integer `doc_id` and a string `text`. Unless their
docstrings say otherwise, they all handle edge cases the same way:

- A null text is treated as an empty string.
- Each text is processed as a single value in a single task, so executor memory limits its length.
  Each operator documents its memory use as a multiple of the text's size in bytes (at most 30x).
- Every input row produces a result, including rows with null IDs and duplicate rows.
- Extra columns are never read. An output column overwrites an input column of the same name.
- An empty DataFrame produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
