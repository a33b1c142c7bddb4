"""Making this package's Python functions available to Spark's Python workers.

Functions run by ``mapInPandas`` or pandas UDFs are pickled on the driver and
unpickled by every Python worker.  Registering the package for pickling by
value sends the code along with the task, so workers need no installed copy;
on a cluster that ships the package with ``--py-files`` this is harmless.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

_registered = False


def ship_package(spark: SparkSession | None = None) -> None:
    """Pickle this package's functions by value from now on (idempotent)."""
    global _registered
    if not _registered:
        cloudpickle.register_pickle_by_value(sys.modules["lyricguard"])
        _registered = True
