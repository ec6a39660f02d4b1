"""Zone-free conversions of epoch seconds and the calendar parts of a time.

Event times are epoch seconds.  They are turned into ``TIMESTAMP_NTZ`` by
adding seconds to the epoch literal, so results never depend on the
session time zone.  Dates are taken as whole days since the epoch, which is
both zone-free and cheaper than going through a timestamp.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def from_epoch(ts, unit: str = "s") -> Column:
    """Epoch ``ts`` as a zone-free timestamp; ``unit`` is ``'s'`` or ``'ms'``."""
    if unit not in ("s", "ms"):
        raise ValueError(f"unit must be 's' or 'ms', not {unit!r}")
    part = "SECOND" if unit == "s" else "MILLISECOND"
    return F.timestamp_add(part, _col(ts), F.expr(EPOCH))


def epoch_date(ts) -> Column:
    """Calendar date of epoch seconds ``ts`` (zone-free)."""
    days = F.floor(_col(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def month_start(d) -> Column:
    """First day of the month of date or timestamp ``d``."""
    return F.trunc(_col(d).cast("date"), "MM")


def hour_of(t) -> Column:
    """Hour of the day, 0 to 23."""
    return F.hour(_col(t))


def iso_week_of(t) -> Column:
    """ISO-8601 week number: weeks start on Monday, week 1 holds January 4."""
    return F.weekofyear(_col(t))


def sunday_weekday(t) -> Column:
    """Day of the week numbered from Sunday 0 to Saturday 6."""
    return F.dayofweek(_col(t)) - F.lit(1)


def calendar_parts(t) -> list[Column]:
    """hour, day, week, month, year and weekday columns of timestamp ``t``."""
    t = _col(t)
    return [
        F.hour(t).alias("hour"),
        F.dayofmonth(t).alias("day"),
        F.weekofyear(t).alias("week"),
        F.month(t).alias("month"),
        F.year(t).alias("year"),
        sunday_weekday(t).alias("weekday"),
    ]
