"""Time parsing and calendar helpers (the session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_wallclock(col: Column | str, lenient: bool = False) -> Column:
    """Parse UTC wall-clock text 'yyyy-MM-dd HH:mm:ss[.ffffff]' (space or 'T').

    Strict by default: a malformed value fails the job, as the landing load
    would. ``lenient=True`` turns malformed values into null instead.
    """
    col = F.col(col) if isinstance(col, str) else col
    return col.try_cast("timestamp") if lenient else col.cast("timestamp")


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds elapsed from start to end, any fraction dropped."""
    return F.timestamp_diff("SECOND", start, end)


def month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of an instant, as a date."""
    return F.trunc(F.to_date(ts), "month")
