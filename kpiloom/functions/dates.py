"""Calendar expressions: day extraction and period starts at a named grain."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Calendar grains, finest first. Weeks start on Monday.
GRAINS = ("day", "week", "month", "quarter", "year")


def period_start(day: Column, grain: str) -> Column:
    """First day of the period holding ``day``: the day itself, its Monday, or the first day
    of its month, quarter or year."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    if grain == "day":
        return day
    return F.trunc(day, grain)


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def whole_hours(start: Column, end: Column) -> Column:
    """Whole hours from ``start`` to ``end``, truncated (rounded down for positive spans).

    Subtracting zone-less timestamps gives an interval that no clock change can shift."""
    span = end - start
    return (F.extract(F.lit("DAY"), span) * 24 + F.extract(F.lit("HOUR"), span)).cast("long")


def hours(n: int) -> Column:
    """A day-time interval of ``n`` hours, to add to timestamps."""
    return F.expr(f"INTERVAL {int(n)} HOURS")


def hour_start(ts: Column) -> Column:
    """The whole hour holding a zone-less timestamp, built from its own fields so that the
    session time zone never shifts it (``date_trunc`` would return a zoned timestamp)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts),
                                F.lit(0), F.lit(0))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text, parsed as text so the
    session time zone cannot shift it."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
