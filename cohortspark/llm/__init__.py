"""Operators for preparing text, page and vector corpora for language models.

Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Tasks carry this subpackage's functions, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
