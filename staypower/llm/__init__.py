"""Operators that prepare a text corpus for training language models.

A documents table has an integer `doc_id` column and a `text` column. Unless documented otherwise:

- null text is treated as empty, and text is never truncated;
- duplicate rows and rows with a duplicate or null `doc_id` are processed as regular documents;
- other columns are never read, so their names and null values have no effect;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
