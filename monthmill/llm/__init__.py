"""Operators that prepare a text corpus for training a language model.

Spark handles partitioning and shuffles, and tasks process whole Arrow batches with NumPy. Documents
have a ``doc_id`` and a ``text``; see ``README.md`` in this folder for each operator's design.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need numpy and pyarrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
