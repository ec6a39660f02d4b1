"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from playmart.functions.timeparts import (
    calendar_parts,
    epoch_date,
    from_epoch,
    hour_of,
    iso_week_of,
    month_start,
    sunday_weekday,
)
from playmart.functions.text import normalized_title, platform_of

__all__ = [
    "calendar_parts", "epoch_date", "from_epoch", "hour_of", "iso_week_of",
    "month_start", "sunday_weekday", "normalized_title", "platform_of",
]
