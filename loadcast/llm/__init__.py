"""LLM training data preparation: extraction, filtering, deduplication, mixing and tokenization.

Document operators read the ``doc_id`` (integer) and ``text`` columns. Unless documented otherwise,
they handle edge cases as follows:

* A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
  carriage return. Text is never truncated, and null text is treated as empty.
* Each input row produces one output row, so empty input produces empty output. Rows with the same
  id and text are treated as one document and get the same result.
* Documents are ordered by id, nulls last. Ties are broken by a hash of the text.
* Other columns are passed through, unless overwritten by an output column with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
