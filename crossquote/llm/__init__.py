"""Operators that turn a table of documents into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column; both are nullable, and duplicate
rows are allowed. Every operator processes the full text, treats null text as empty, and returns an
empty result for empty input. There are two kinds of operator:

- Annotation operators return the columns listed in ``keep``, followed by their output columns. On a
  name collision, the output column replaces the passthrough column.
- Cleaning and reordering operators return the input columns, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
