"""Text corpus preparation for language model training.

Nothing else in wardlake imports this package. In addition to PySpark and NumPy, it requires
PyArrow, pandas, xxhash, zstandard and tokenizers on both the driver and the executors.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that wardlake need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
