"""Text corpus preprocessing for language model training.

Operators take a DataFrame and return it with their output columns added, overwriting any existing
columns of the same name. Documents require `doc_id` and `text`; other columns pass through as is.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
