"""Strict text-to-value parsing.

Raw feeds carry numbers as text with junk mixed in.  These expressions accept
only the stated formats and give null for anything else, without raising under
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# An optionally signed decimal number: digits with an optional fraction, or a
# bare fraction.  No exponent, no NaN or infinity.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An optionally signed whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# yyyy-MM-dd HH:mm:ss, hours 00-23, minutes and seconds 00-59
DATETIME_PATTERN = (r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])\z")
# M/d/yyyy H:mm, no zero padding required
HOUR_KEY_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_decimal(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_PATTERN)


def is_integer(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def parse_decimal(c: Column | str) -> Column:
    """Double value of decimal text, else null."""
    c = _col(c)
    return F.when(is_decimal(c), c.try_cast("double"))


def parse_integer(c: Column | str, type_name: str = "bigint") -> Column:
    """Whole-number text as ``type_name``; null when not a whole number or out
    of range."""
    c = _col(c)
    return F.when(is_integer(c), c.try_cast(type_name))


def parse_datetime(c: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; null when malformed or not
    a real time."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, DATETIME_PATTERN, i).cast("int")

    return F.when(
        c.rlike(DATETIME_PATTERN),
        F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5),
                                 part(6).cast("decimal(8,6)")),
    )


def parse_hour_key(c: Column | str) -> Column:
    """``M/d/yyyy H:mm`` as ``timestamp_ntz``, like ``6/4/2025 8:00``."""
    c = F.trim(_col(c))

    def part(i: int) -> Column:
        return F.regexp_extract(c, HOUR_KEY_PATTERN, i).cast("int")

    return F.when(
        c.rlike(HOUR_KEY_PATTERN),
        F.try_make_timestamp_ntz(part(3), part(1), part(2), part(4), part(5), F.lit(0)),
    )
