"""Text corpus preparation for language-model training.

Each module implements one operator over a table of documents with the columns ``doc_id`` and
``text``; ``queries`` applies them to a folder of tables. Operators select only the columns they
need, so extra input columns never collide with their own. Null text is treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
