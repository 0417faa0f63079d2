"""Preparation of text corpora for language models, as Spark jobs over document tables.

Functions that run in Python workers are shipped with their code, so the workers
do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
