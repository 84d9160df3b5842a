"""Operators that prepare web pages and text corpora for training language models.

Documents have `doc_id` and `text` columns. Unless an operator documents otherwise:

- null text is treated as empty, and an empty input produces an empty result;
- each row is evaluated on its own text, even if its ID is null or duplicated;
- other columns pass through unchanged, unless overwritten by an output column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
