"""Time text parsing and rendering as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.config import INPUT_TIMEZONE

# ISO 8601 calendar date (extended or basic), then optionally 'T' or one
# space and hh, hh:mm or hh:mm:ss[.ffffff], then optionally Z or +hh:mm.
TIME_PATTERN = (
    r"^(?:([0-9]{4})-([0-9]{2})-([0-9]{2})|([0-9]{4})([0-9]{2})([0-9]{2}))"
    r"(?:[T ]([0-9]{2})(?::([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?$"
)


_MARK = "\u0001"
# Rewrites a matching text to "<mark>year;month;day;hour;minute;second;fraction;zone"
# (absent parts empty) in one regex pass; non-matching text is left unchanged.
_CANONICAL = _MARK + "$1$4;$2$5;$3$6;$7;$8;$9;$10;$11"


# Complete times with an offset, as phones write them: Spark's own cast reads these the same way.
_FULL_TIME = (
    r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
    r"(?:Z|[+-](?:0[0-9]|1[0-7]):[0-5][0-9])\z"
)


def full_time_utc(text: Column) -> Column:
    """The UTC instant of a complete time with an offset; null for all other text, which ``time_fields`` may still read."""
    return F.when(text.rlike(_FULL_TIME), text.try_cast("timestamp"))


def time_fields(text: Column) -> Column:
    """Split ISO 8601 text into its parts with a single regex pass.

    Returns array<string> [year, month, day, hour, minute, second, fraction,
    zone] (absent parts empty), or an array whose first item does not start
    with the match mark when the text does not match.  Materialise it as a
    column before ``utc_from_fields`` so the regex runs once per value.
    """
    return F.split(F.regexp_replace(text, TIME_PATTERN, _CANONICAL), ";", -1)


def utc_from_fields(fields: Column, default_zone: str = INPUT_TIMEZONE) -> Column:
    """The UTC instant described by ``time_fields`` output; null when invalid."""
    head = F.get(fields, 0)
    matched = F.startswith(head, F.lit(_MARK))

    def number(i: int) -> Column:
        return F.coalesce(F.nullif(F.get(fields, i), F.lit("")).cast("int"), F.lit(0))

    year = F.substr(head, F.lit(2)).cast("int")
    month, day = F.get(fields, 1).cast("int"), F.get(fields, 2).cast("int")
    hour, minute, second = number(3), number(4), number(5)
    fraction = F.rpad(F.get(fields, 6), 6, "0")
    zone = F.get(fields, 7)
    offset_ok = (F.substring(zone, 2, 2).cast("int") <= 23) & (F.substring(zone, 5, 2).cast("int") <= 59)
    tz = (
        F.when(zone == "", F.lit(default_zone))
        .when(zone == "Z", F.lit("+00:00"))
        .otherwise(zone)
    )
    seconds = F.concat(second.cast("string"), F.lit("."), fraction).cast("decimal(8,6)")
    sane = (
        (year >= 1)
        & (hour <= 23)
        & (minute <= 59)
        & (second <= 59)
        & ((zone == "") | (zone == "Z") | offset_ok)
    )
    made = F.try_make_timestamp(year, month, day, hour, minute, seconds, tz)
    return F.when(matched, F.when(sane, made))


def to_utc(text: Column, default_zone: str = INPUT_TIMEZONE) -> Column:
    """ISO 8601 text to a UTC instant; null for null, empty or unreadable text.

    Accepted: YYYY-MM-DD or YYYYMMDD, optionally followed by 'T' or one space
    and hh, hh:mm or hh:mm:ss with up to six fraction digits, optionally
    ending in Z or +hh:mm.  ``Z`` and offsets are honoured; text without an
    offset is local time in ``default_zone``.  Impossible dates give null.
    """
    return utc_from_fields(time_fields(text), default_zone)


def iso_text(ts: Column) -> Column:
    """Render an instant as ``YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00`` in UTC.

    The six-digit fraction appears only when the microsecond part is non-zero.
    Assumes a UTC session (see ``trailmark.configure``).
    """
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    fractional = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(F.unix_micros(ts) % 1000000 == 0, whole).otherwise(fractional)
