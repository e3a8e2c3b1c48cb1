"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_of(ts: str | Column = "ts") -> Column:
    """Hour of day of a timestamp without time zone, as an int.

    Purchase times are wall-clock times without a zone, so the hour is taken
    as stored.  A zoned timestamp is first converted to wall-clock time in the
    session time zone.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.hour(c.cast("timestamp_ntz")).cast("int")
