"""Small hand-built tables in the layout of the real ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import types as T

_TYPES = {"string": T.StringType(), "double": T.DoubleType(), "bigint": T.LongType(),
          "timestamp": T.TimestampType(), "int": T.IntegerType()}

_BASE = dt.datetime(2010, 1, 1)


def at(days: int) -> dt.datetime:
    """A receipt time ``days`` after a fixed base time."""
    return _BASE + dt.timedelta(days=days)
