"""Spark jobs to ingest, analyse, document and search the datasets of a municipal open-data portal."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the executor-side helpers by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
