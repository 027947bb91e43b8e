"""Numeric text parsing and rendering as Spark column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal grammar accepted for numeric text: optional sign, digits with an
# optional fraction (single underscores allowed between digits), optional
# exponent, optional surrounding white space.
_DIGITS = r"[0-9]+(?:_[0-9]+)*"
NUMBER_PATTERN = (
    rf"^\s*[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?\s*$"
)
# Special values spelled in any case.
SPECIAL_PATTERN = r"^\s*[+-]?(?i:nan|inf|infinity)\s*$"


def to_number(text: Column) -> Column:
    """Numeric text to double; null for null, empty or junk text.

    Accepts what a general-purpose float reader accepts: signs, fractions,
    exponents, digit-group underscores and nan/inf/infinity in any case.
    Suffixes such as ``1d`` and hexadecimal are refused.
    """
    plain = F.when(F.contains(text, F.lit("_")), F.replace(text, F.lit("_"), F.lit(""))).otherwise(text)
    trimmed = F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    special = (
        F.when(F.endswith(trimmed, F.lit("nan")), F.lit(float("nan")))
        .when(F.startswith(trimmed, F.lit("-")), F.lit(float("-inf")))
        .otherwise(F.lit(float("inf")))
    )
    return (
        F.when(text.rlike(NUMBER_PATTERN), F.trim(plain, F.lit(" \t\n\r\f\u000b")).try_cast("double"))
        .when(text.rlike(SPECIAL_PATTERN), special)
        .otherwise(F.lit(None).cast("double"))
    )


def float_text(x: Column) -> Column:
    """Shortest round-trip decimal text of a double, in the common 'repr' style.

    Fixed notation with at least one fractional digit (``139.0``) for decimal
    exponents from -4 to 15, otherwise exponent form such as ``1e-05`` or
    ``1.5e+16``.  NaN and infinities print as ``nan``, ``inf`` and ``-inf``.
    The digits come from Spark's own double-to-text cast.
    """
    s = x.cast("string")
    magnitude = F.abs(x)
    zeros = r"(\.[0-9]+?)0+$"
    # The JVM writes other values as d.dE<exponent>; a decimal of 22 places holds every digit of those shown in fixed notation.
    fixed = F.regexp_replace(s.cast("decimal(38,22)").cast("string"), zeros, "$1")
    exponent = F.regexp_replace(F.regexp_replace(F.replace(s, F.lit(".0E"), F.lit("E")), "E([0-9])", "e+$1"), "E-([0-9])$", "e-0$1")
    return (
        # Where the JVM's text is already in plain notation it is the same text.
        F.when(((magnitude >= 1e-3) & (magnitude < 1e7)) | (x == 0), s)
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .when((magnitude >= 1e-4) & (magnitude < 1e16), fixed)
        .otherwise(F.replace(exponent, F.lit("E"), F.lit("e")))
    )


def _pow2(s: Column) -> Column:
    """2**s as an exact decimal(38,0) for 0 <= s <= 124."""
    low = F.least(s, F.lit(62))
    high = F.greatest(s - 62, F.lit(0))
    one = F.lit(1).cast("bigint")
    a = F.call_function("shiftleft", one, low).cast("decimal(20,0)")
    b = F.call_function("shiftleft", one, high).cast("decimal(20,0)")
    return (a * b).cast(
        "decimal(38,0)"
    )


def round6(x: Column) -> Column:
    """Round a double to 6 decimal places on its exact binary value.

    Decimal-text rounding goes wrong when the shortest text of ``x`` ends in
    a 5 at the seventh place although the binary value lies just below or
    above that tie; such cases are settled by an exact integer comparison
    of the scaled binary value with the tie.  True binary ties round half
    to even.
    """
    d = x.cast("decimal(38,18)")
    ad = F.abs(d)
    scaled = ad * F.lit(1000000)
    frac = scaled - F.floor(scaled)
    at_tie = frac == F.lit(0.5).cast("decimal(2,1)")
    ax = F.abs(x)
    s = (F.lit(53) - F.floor(F.log2(ax))).cast("int")
    mantissa = (ax * F.pow(F.lit(2.0), s)).cast("decimal(38,0)")
    lhs = (mantissa * F.lit(10000000).cast("decimal(8,0)")).cast("decimal(38,0)")
    tie_units = (ad * F.lit(10000000)).cast("decimal(38,0)")
    rhs = (tie_units * _pow2(s)).cast("decimal(38,0)")
    lower = F.floor(scaled)
    even_up = (lower % 2) == 1
    magnitude = (
        F.when(~at_tie, F.round(ad, 6) * F.lit(1000000))
        .when(lhs > rhs, lower + 1)
        .when(lhs < rhs, lower)
        .when(even_up, lower + 1)
        .otherwise(lower)
    )
    value = (magnitude.cast("double") / F.lit(1000000.0))
    signed = F.when(x < 0, -value).otherwise(value)
    return (
        F.when(x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")), x)
        .when(ax < 5e-7, F.when(x < 0, F.lit(-0.0)).otherwise(F.lit(0.0)))
        .otherwise(signed)
    )
