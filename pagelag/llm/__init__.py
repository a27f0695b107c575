"""Text corpus preprocessing for language-model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column. Unless documented
otherwise, an operator returns one row per input row, including duplicates, and passes other columns
through. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
