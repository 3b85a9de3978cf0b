"""Operators that prepare language-model training data.

Functions of this package are shipped to the executors by value, so a cluster needs only the
third-party libraries (numpy, pandas, pyarrow, tokenizers, tiktoken), not a copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
