"""Operators that prepare text corpora for training language models.

Each module holds one operator: a DataFrame in, a DataFrame out, plus the
report over a folder of tables that applies it. Nothing outside this
package depends on it.

Functions of this package that run in tasks travel to the executors with
their code, so the package need not be installed there.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
