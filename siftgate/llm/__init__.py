"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, each operator takes a DataFrame of documents with an integer `doc_id` and a `text`, and:

- null text is treated as empty, and invalid UTF-8 bytes as U+FFFD;
- text is never truncated, regardless of length;
- empty input produces an empty result with the usual schema;
- operators that *add* columns preserve all rows, including duplicates, and all existing columns, overwriting only those
  with the same name as an added column; other operators ignore any columns they do not reference.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
