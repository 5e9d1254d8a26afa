"""Calendar buckets of a pickup time.

Times are ``timestamp_ntz`` local city time, so no function here depends on
the session time zone.

``mode='calendar'`` uses the real calendar.  ``mode='legacy'`` derives weekdays
and weekends from the day of month alone: the weekday is named from
``day_of_month % 7`` and only the 4th and 5th are weekend days, so that
results computed that way can be reproduced.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from tripflow import config

MODES = ("calendar", "legacy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_mode(mode: str) -> None:
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")


def hour_start(ts: Column | str) -> Column:
    """The timestamp truncated to the start of its hour, still zone-less."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t),
                                F.lit(0), F.lit(0))


def hour_key(ts: Column | str) -> Column:
    """The weather file's hour text, like ``6/4/2025 8:00`` (no zero padding)."""
    return F.date_format(_col(ts), "M/d/yyyy H:00")


def day_of_week(ts: Column | str, mode: str = "calendar") -> Column:
    """English weekday name of the pickup date."""
    _check_mode(mode)
    t = _col(ts)
    if mode == "calendar":
        return F.date_format(t, "EEEE")
    names = F.array(*[F.lit(n) for n in config.LEGACY_WEEKDAY_NAMES])
    return F.element_at(names, (F.dayofmonth(t) % 7 + 1).cast("int"))


def part_of_day(ts: Column | str) -> Column:
    """night 0-6, morning 7-11, afternoon 12-16, evening 17-23."""
    h = F.hour(_col(ts))
    return (F.when(h <= 6, "night").when(h <= 11, "morning")
            .when(h <= 16, "afternoon").otherwise("evening"))


def is_weekend(ts: Column | str, mode: str = "calendar") -> Column:
    _check_mode(mode)
    t = _col(ts)
    if mode == "calendar":
        # dayofweek: 1 is Sunday, 7 is Saturday.
        return F.dayofweek(t).isin(1, 7)
    return F.dayofmonth(t).isin(*config.LEGACY_WEEKEND_DAYS)


def weekend_or_weekday(ts: Column | str, mode: str = "calendar") -> Column:
    return F.when(is_weekend(ts, mode), "weekend").otherwise("weekday")


def weekday_rush_hour(ts: Column | str, mode: str = "calendar") -> Column:
    """``Rush Hour`` on a weekday at hours 8, 9 and 15 to 19, else ``Normal``."""
    t = _col(ts)
    rush = ~is_weekend(t, mode) & F.hour(t).isin(*config.RUSH_HOURS)
    return F.when(rush, "Rush Hour").otherwise("Normal")


def event_time(ts: Column | str) -> Column:
    """A zone-less local time as a ``timestamp`` instant (the wall clock read
    as UTC), for streaming watermarks, which need a zoned type.  Independent
    of the session time zone."""
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                             _col(ts))
    return F.timestamp_micros(micros)


def local_time(instant: Column | str) -> Column:
    """The inverse of ``event_time``: back to a zone-less local time."""
    epoch = F.timestamp_micros(F.lit(0))
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(instant))
    return F.timestamp_add("MICROSECOND", micros,
                          F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
