"""Prepare a document corpus as training data for language models.

Documents are rows with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text is processed in full regardless of length;
- a null `doc_id` is treated as a regular ID;
- empty input produces an empty result with the usual schema;
- other columns are never read. Reports omit them, filters pass them through unchanged, and
  `with_...` functions overwrite only the columns they document.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
