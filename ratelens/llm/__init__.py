"""Preparing text corpora, embeddings and dialogues for model training.

Each module holds one operator with a general DataFrame interface and a
function of ``(spark, data_dir)`` that runs it over the tables of a folder.

Functions that tasks run are sent to the executors by value, so this package
need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
