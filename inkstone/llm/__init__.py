"""Preparing text corpora for language-model training: deduplication, filtering and packing.

Functions of this package that run on executors travel with the job, so the executors need only
NumPy, PyArrow and ``tokenizers``, not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
