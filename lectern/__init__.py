"""lectern: retrieval-augmented question answering over paper metadata, as Spark jobs.

The package's own functions travel to executors inside the task closures
(pickled by value), so Python workers need only PySpark, NumPy and PyArrow,
not an installed copy of this package.
"""

from pyspark import cloudpickle as _cloudpickle

import lectern as _self

_cloudpickle.register_pickle_by_value(_self)

__all__: list[str] = []
