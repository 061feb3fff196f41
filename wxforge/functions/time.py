"""Observation time text -> UTC instant, date and month.

Readings carry local time with its UTC offset, ``yyyy-MM-dd HH:mm:ss.SSS +HHMM``; some
spell the offset ``+HH:MM`` and some leave it out, which means UTC. The offset is made
explicit before parsing, so the instant never depends on the session time zone, and
dates are taken from epoch days rather than the session's calendar.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Groups: 1 date and time to the second, 2 fraction digits, 3 offset sign, 4 hours, 5 minutes.
_SHAPE = r"^(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})(?:\.(\d{1,6}))?(?: ([+-])(\d{2}):?(\d{2}))?$"
_PATTERN = "yyyy-MM-dd HH:mm:ss.SSSSSS Z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The common spelling, ``yyyy-MM-dd HH:mm:ss.SSS +HHMM``, is handled by fixed positions
# without regular expressions; other spellings take the general path.
_COMMON_LENGTH = 29
_COMMON_PATTERN = "yyyy-MM-dd HH:mm:ss.SSS Z"


def _is_common(t: Column) -> Column:
    # Digits are not checked here: the fixed-pattern parse rejects anything else, and a
    # text of this exact shape that it rejects matches no other spelling either.
    return (
        (F.length(t) == _COMMON_LENGTH)
        & (F.substring(t, 20, 1) == ".")
        & F.substring(t, 25, 1).isin("+", "-")
    )


def offset_minutes(text) -> Column:
    """Signed UTC offset in minutes written in the text; 0 without one; null if unparseable."""
    t = F.trim(_col(text))
    common = F.substring(t, 26, 2).try_cast("int") * 60 + F.substring(t, 28, 2).try_cast("int")
    common = F.when(F.substring(t, 25, 1) == "-", -common).otherwise(common)
    return F.when(_is_common(t), common).otherwise(_general_offset(t))


def _general_offset(t: Column) -> Column:
    ok = t.rlike(_SHAPE)
    sign = F.regexp_extract(t, _SHAPE, 3)
    hours = F.regexp_extract(t, _SHAPE, 4)
    minutes = F.regexp_extract(t, _SHAPE, 5)
    value = hours.cast("int") * 60 + minutes.cast("int")
    return (
        F.when(~ok, F.lit(None).cast("int"))
        .when(sign == "", F.lit(0))
        .when(sign == "-", -value)
        .otherwise(value)
    )


def observed_at(text) -> Column:
    """UTC instant of the local time text; null for null or unparseable text."""
    t = F.trim(_col(text))
    return F.when(
        _is_common(t), F.try_to_timestamp(t, F.lit(_COMMON_PATTERN))
    ).otherwise(_general_instant(t))


def _general_instant(t: Column) -> Column:
    seconds = F.regexp_extract(t, _SHAPE, 1)
    fraction = F.rpad(F.regexp_extract(t, _SHAPE, 2), 6, "0")
    sign = F.regexp_extract(t, _SHAPE, 3)
    offset = F.when(sign == "", F.lit("+0000")).otherwise(
        F.concat(sign, F.regexp_extract(t, _SHAPE, 4), F.regexp_extract(t, _SHAPE, 5))
    )
    normalised = F.when(t.rlike(_SHAPE), F.concat(seconds, F.lit("."), fraction, F.lit(" "), offset))
    return F.try_to_timestamp(normalised, F.lit(_PATTERN))


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def local_date_text(text) -> Column:
    """The calendar date written in the local time text, before any conversion."""
    t = F.trim(_col(text))
    return F.when(t.rlike(_SHAPE), F.to_date(F.substring(t, 1, 10)))
