"""Operators that turn raw web text and embeddings into training data."""

import sys

from pyspark import cloudpickle

# Tasks carry these functions with them: executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
