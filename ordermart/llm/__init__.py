"""Operators that prepare a text corpus for training language models.

Documents have an integer ``doc_id`` and a ``text``. Unless documented otherwise, an operator returns one row per
input row, including duplicate rows and null ids, and passes extra columns through. Added columns overwrite input
columns of the same name. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
