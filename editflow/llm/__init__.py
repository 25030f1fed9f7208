"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface; ``jobs`` applies them
to the landed tables of a folder. Nothing else in the library imports this
package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with their code, so that
# executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
