"""Property listing analytics and price models on PySpark.

`plans` and `streaming` contain the jobs. They are composed from `sources` (reading and writing),
`functions` (column expressions), `operators` (DataFrame transformations) and `models`.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in Python workers are serialized with their tasks
# and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
