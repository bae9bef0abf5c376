"""Text corpus preparation for language-model training: extraction, filtering, deduplication and mixing.

Operators take a DataFrame of documents with a ``text`` column and, if they compare rows, an integer
``doc_id``. Added columns overwrite input columns of the same name; all other columns are preserved.
Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
