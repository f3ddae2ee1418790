"""Parallel-corpus preparation, batch translation and translation scoring on PySpark."""

import sys

from pairloom.shipping import register_pickle_by_value

__version__ = "0.1.0"

register_pickle_by_value(sys.modules[__name__])
