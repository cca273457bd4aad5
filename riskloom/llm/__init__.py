"""Corpus preparation for language-model training: filtering, deduplication, tokenization and vector search.

Nothing else in the library imports this package. See ``README.md`` in this directory for documentation.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need the third-party dependencies installed, but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
