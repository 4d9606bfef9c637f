"""Text corpus preparation for language model training.

Document operators take a DataFrame with an integer ``doc_id`` and a ``text`` column; see
``documents`` for their shared conventions. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
