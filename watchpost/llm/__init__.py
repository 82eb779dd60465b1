"""Text corpus preprocessing for language-model training.

Documents are rows with an integer ``doc_id`` and a ``text``. Unless an operator says otherwise:

- rows with a null id are dropped, and null text is treated as an empty string;
- rows with the same id are duplicates of one document, and each gets that document's result;
- texts are never truncated, and empty input produces empty output;
- other columns are never read, regardless of their names, and functions that return documents
  pass them through unchanged.

A word is a run of characters other than the space and the ASCII control characters from tab to
carriage return. Results do not depend on the order or the partitioning of the input.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
