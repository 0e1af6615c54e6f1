"""chatlens: chat analytics for recorded live streams on Spark."""

import sys

try:
    from pyspark import cloudpickle as _cloudpickle

    # Python tasks (pandas maps, the SQL scoring function) carry this package's code with
    # them, so executors need not have it installed.
    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
