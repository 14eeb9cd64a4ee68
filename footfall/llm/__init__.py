"""Operators that turn a table of documents into training data for language models.

Documents are a DataFrame with an integer ``doc_id`` and a string ``text``. All operators follow
these conventions, and each docstring explains how they affect that operator's output:

- Null text is treated as empty, and long texts are never truncated.
- A null ``doc_id`` is a valid id and sorts last wherever the smallest id is selected.
- Duplicate ids and duplicate rows are allowed.
- Extra columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
