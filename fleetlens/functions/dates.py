"""Date and time parts used as grouping keys.

All work on zone-less timestamps with functions that do not pass through the
session time zone (``to_date``, ``hour``, ``minute``, ``trunc``), so results do
not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(x) -> Column:
    return x if isinstance(x, Column) else F.col(x)


def month_label(ts) -> Column:
    """'yyyy-MM' of a date or timestamp."""
    return F.date_format(F.to_date(_c(ts)), "yyyy-MM")


def month_start(ts) -> Column:
    return F.trunc(F.to_date(_c(ts)), "month")


def week_start(ts) -> Column:
    """The Monday on or before the date."""
    return F.trunc(F.to_date(_c(ts)), "week")


def clock_hhmm(ts) -> Column:
    """24-hour clock text HH:mm."""
    ts = _c(ts)
    return F.format_string("%02d:%02d", F.hour(ts), F.minute(ts))


def hour_start(ts) -> Column:
    """The timestamp truncated to its hour, kept zone-less."""
    ts = _c(ts)
    return F.make_timestamp_ntz(
        F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0)
    )


def day_start(d) -> Column:
    """Midnight of a date as a zone-less timestamp."""
    return F.to_date(_c(d)).cast("timestamp_ntz")


def days_between_ts(later, earlier) -> Column:
    """(later - earlier) in fractional days, for zone-less timestamps."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return micros.cast("double") / 86_400_000_000.0


def whole_days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (negative when later < earlier)."""
    micros = F.timestamp_diff("MICROSECOND", _c(earlier), _c(later))
    return F.floor(micros / F.lit(86_400_000_000)).cast("int")
