"""Preparation of text corpora for training language models.

Each module holds one operator over a table of documents or web pages; the
jobs over a source folder are in :mod:`lotwise.llm.jobs`. Functions that run
inside tasks travel with the job, so executors need the third-party libraries
but no copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
