"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date_from_millis(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_col(ms) / MS_PER_DAY).cast("int"))


def utc_date_from_seconds(sec) -> Column:
    """UTC calendar date of an epoch-second value."""
    return F.date_from_unix_date(F.floor(_col(sec) / 86_400).cast("int"))


def utc_hour_from_seconds(sec) -> Column:
    """UTC hour of day (0-23) of an epoch-second value."""
    return F.pmod(F.floor(_col(sec) / 3600), F.lit(24)).cast("int")


def week_ending_sunday(day) -> Column:
    """The Sunday closing the Monday-to-Sunday week that holds ``day``."""
    return F.next_day(F.date_sub(_col(day), 1), "Sun")


def month_end(day) -> Column:
    return F.last_day(_col(day))


def month_start(day) -> Column:
    return F.trunc(_col(day), "month")


def full_weekday_name(day) -> Column:
    """'Monday' .. 'Sunday' from the day-of-week number, locale-free."""
    names = F.array(*[F.lit(n) for n in
                      ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")])
    return F.element_at(names, F.dayofweek(_col(day)))
