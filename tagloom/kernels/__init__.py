"""NumPy and Arrow code that runs inside tasks, one batch of rows at a time.

It travels with the tasks that call it, so executors need no copy of this package. For that
reason these modules import nothing else from it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
