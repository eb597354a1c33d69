"""Timezone-naive timestamp literals."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit


def timestamp_ntz_lit(timestamp: datetime | str | None) -> Column:
    """Return a `timestamp_ntz` literal. Plain `lit` reads a datetime in the system time zone."""
    return lit(None if timestamp is None else str(timestamp)).cast("timestamp_ntz")
