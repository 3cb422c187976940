"""Text corpus preparation for language model training: filtering, deduplication, search, tokenization and layout.

Document operators take a DataFrame with an integer ``doc_id`` and a string ``text``. Additional columns may have
any name. Operators that return documents pass these columns through, and output columns overwrite input columns
of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
