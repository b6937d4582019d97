"""Account balances, statement mailing and delivery tracking on Apache Spark."""

import sys

from pyspark import cloudpickle

from ledgerpost.settings import Settings

# Pickle the few functions that run in Python workers by value,
# so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["Settings"]
