"""Link gazetteer places to authority file records with Spark."""

import sys

from pyspark import cloudpickle

# Pickle task-side functions by value so that the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
