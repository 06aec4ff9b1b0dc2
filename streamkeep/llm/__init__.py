"""Operators that turn a document corpus into training data: scoring, filtering, deduplication, mixing, packing.

Every operator takes and returns DataFrames; the jobs beside them read the tables of a folder.
Functions that run in Python tasks carry their code with them, so executors need the third-party
libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
