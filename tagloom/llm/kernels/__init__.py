"""NumPy and Arrow kernels that run inside tasks, on one bounded batch of rows at a time.

The kernels are pickled by value with the tasks that call them, so the library does not need to be
installed on executors. These modules must therefore not import from the rest of the library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
