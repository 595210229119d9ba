"""NumPy kernels that Spark tasks apply to one batch of examples at a time.

Spark's generated code stops being JIT-compiled once an expression has a few hundred terms, so wide
dot products run here instead. A batch is a ``(n_features + 1, n_rows)`` matrix whose last row holds
the labels, and weights are ``(n_models, width)``, so many models can be evaluated in a single scan.

These modules import nothing from the rest of the package and are pickled by value, so the package
does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
