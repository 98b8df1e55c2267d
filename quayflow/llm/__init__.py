"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with an integer `doc_id` and a string `text`. Unless noted
otherwise, null text is treated as empty, null or duplicate ids get no special handling, empty input
produces empty output, and extra columns do not affect processing, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
