"""Text renderings used by exports and the bulk-load format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.numbers import float_text


def point_ewkt(latitude: Column, longitude: Column) -> Column:
    """``SRID=4326;POINT(<lng> <lat>)``; null when a coordinate is null or zero."""
    ok = latitude.isNotNull() & longitude.isNotNull() & (latitude != 0) & (longitude != 0)
    text = F.concat(F.lit("SRID=4326;POINT("), float_text(longitude), F.lit(" "), float_text(latitude), F.lit(")"))
    return F.when(ok, text)


def hash_name(username: Column) -> Column:
    """ASCII-safe file name part for a user.

    All-ASCII names keep letters, digits, ``_``, ``-`` and ``.`` and map every
    other character to ``_``; other names become ``user_`` plus the first
    eight hex digits of the MD5 of their UTF-8 bytes.  An empty result or a
    lone ``_`` becomes ``user``.
    """
    ascii_only = username.rlike(r"^[\x00-\x7F]*$")
    cleaned = F.regexp_replace(username, r"[^A-Za-z0-9_.\-]", "_")
    hashed = F.concat(F.lit("user_"), F.substring(F.md5(F.encode(username, "UTF-8")), 1, 8))
    name = F.when(ascii_only, cleaned).otherwise(hashed)
    return F.when(username.isNull(), F.lit(None)).when((name == "") | (name == "_"), F.lit("user")).otherwise(name)


def plain_name(username: Column) -> Column:
    """File name part keeping Unicode letters and digits, ``_``, ``-`` and ``.``."""
    return F.regexp_replace(username, r"[^\p{L}\p{N}_.\-]", "_")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch, truncated toward zero; null at exactly 0."""
    micros = F.unix_micros(ts)
    seconds = (micros - micros % 1000000) / 1000000
    return F.when(micros != 0, seconds.cast("bigint"))
