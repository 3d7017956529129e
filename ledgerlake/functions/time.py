"""Time expressions that do not depend on the session time zone.

Business dates carry no time of day; the event time of a deal is its date at
00:00 UTC.  Calendar days and months of instants are taken in UTC.  Computing
through epoch seconds keeps results identical whatever time zone the caller's
session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def event_time(date_col) -> Column:
    """A date as the timestamp of its 00:00 UTC (null stays null)."""
    return F.timestamp_seconds(F.unix_date(_col(date_col)).cast("long") * SECONDS_PER_DAY)


def utc_date(ts_col) -> Column:
    """The UTC calendar day of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts_col)) / SECONDS_PER_DAY).cast("int"))


def month_start(date_col) -> Column:
    """First day of the month of a date."""
    return F.trunc(_col(date_col), "month")


def hours_between(later_ts, earlier_ts) -> Column:
    """Difference of two instants in hours, as double."""
    return (F.unix_micros(_col(later_ts)) - F.unix_micros(_col(earlier_ts))) / F.lit(3_600_000_000.0)


def flatten_window(df, window_col: str = "window"):
    """Replace a ``window`` struct by ``window_start`` / ``window_end`` columns in place."""
    cols = []
    for name in df.columns:
        if name == window_col:
            cols += [F.col(f"{window_col}.start").alias("window_start"), F.col(f"{window_col}.end").alias("window_end")]
        else:
            cols.append(F.col(name))
    return df.select(*cols)
