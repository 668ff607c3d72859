"""Decoding of the register's compact integer dates and digit-string message times.

The source systems write dates as ``YYYYMMDD`` integers and message times as a
digit string ``YYYYMMDDHHMMSS`` followed by hundredths.  Every decoder here is a
pure Catalyst expression built from ``try_`` functions, so an impossible value
(day 00, 31 February, hour 24, letters) becomes null instead of failing the job
under ANSI mode, and the whole decode stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MESSAGE_TIME_DIGITS = 16
_TIME_DIGITS = "^x([0-9]{4})" + "([0-9]{2})" * 6 + "$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def message_time_digits(message_time: Column | str) -> Column:
    """First 16 characters of a message time, right-padded with ``0`` to 16."""
    return F.rpad(F.substring(_col(message_time), 1, MESSAGE_TIME_DIGITS), MESSAGE_TIME_DIGITS, "0")


def decode_message_time(message_time: Column | str) -> Column:
    """Message time as ``TimestampNTZ``; null when not 16 digits forming a real clock time.

    Characters after the 16th are ignored; a shorter value is padded with zeros
    (so a bare ``YYYYMMDD`` reads as midnight).  The digits are put in the form
    that a cast reads, which takes far less generated code than a function of
    six parts; plans copy this expression into their filters too.  Without 16
    digits the ``x`` stays in front, and the cast gives null.
    """
    text = F.concat(F.lit("x"), message_time_digits(message_time))
    return F.regexp_replace(text, _TIME_DIGITS, "$1-$2-$3 $4:$5:$6.$7").try_cast("timestamp_ntz")


def decode_int_date(value: Column | str) -> Column:
    """A ``YYYYMMDD`` integer as ``TimestampNTZ`` at midnight; null when not a calendar date."""
    v = _col(value)
    ts = F.try_make_timestamp_ntz(
        F.floor(v / 10000).cast("int"),
        (F.floor(v / 100) % 100).cast("int"),
        (v % 100).cast("int"),
        F.lit(0),
        F.lit(0),
        F.lit(0).cast("decimal(8,6)"),
    )
    return F.when(v.between(10000101, 99991231), ts)


def is_invalid_int_date(value: Column | str) -> Column:
    """True for a non-null integer that is not a calendar date."""
    v = _col(value)
    return v.isNotNull() & decode_int_date(v).isNull()


def is_invalid_message_time(message_time: Column | str) -> Column:
    """True when a message time cannot be decoded (null counts as invalid)."""
    return decode_message_time(message_time).isNull()


def message_day(message_time: Column | str) -> Column:
    """Calendar day (``DateType``) of a message time: its first 8 digits."""
    return F.to_date(decode_message_time(message_time))


def january_first(year: Column | str) -> Column:
    """1 January 00:00 of a year, as ``TimestampNTZ``."""
    return F.make_timestamp_ntz(_col(year), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed days from ``start`` to ``end`` (23:00 to 01:00 is 0, not 1)."""
    return F.timestamp_diff("DAY", _col(start), _col(end))


def ts_literal(value) -> Column:
    """A ``TimestampNTZ`` literal from ``'YYYY-MM-DD[ HH:MM:SS]'`` text or a naive ``datetime``.

    Going through text keeps the value free of any session or process time zone.
    """
    if hasattr(value, "isoformat"):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast("timestamp_ntz")
