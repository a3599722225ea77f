"""Operators that turn a text corpus into training data for language models.

Documents are DataFrames with `doc_id` and `text` columns. All operators handle edge cases alike:

- Null text is treated as an empty string, and text is never truncated.
- An empty input produces an empty result with the usual schema.
- Output columns overwrite input columns of the same name. Temporary columns never collide with
  the caller's columns, regardless of their names.

Each operator's docstring describes how it handles null ids, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
