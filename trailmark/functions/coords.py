"""Coordinate text parsing for the two export dialects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmark.functions.numbers import to_number


def _pair(lat: Column, lng: Column, paired: bool = True) -> Column:
    if not paired:
        return F.struct(lat.alias("latitude"), lng.alias("longitude"))
    ok = lat.isNotNull() & lng.isNotNull()
    return F.struct(
        F.when(ok, lat).alias("latitude"),
        F.when(ok, lng).alias("longitude"),
    )


def pair(coords: Column) -> Column:
    """Null both values unless both parsed (for results of ``paired=False``)."""
    lat, lng = coords["latitude"], coords["longitude"]
    return _pair(lat, lng)


def degree_texts(text: Column) -> Column:
    """The two parts of ``'35.6°, 139.7°'`` without degree signs; null parts if there aren't exactly two."""
    bare = F.replace(text, F.lit("°"), F.lit(""))
    parts = F.split(bare, ", ", -1)
    two = F.size(parts) == 2
    return F.struct(F.when(two, F.get(parts, 0)).alias("latitude"), F.when(two, F.get(parts, 1)).alias("longitude"))


def geo_texts(text: Column) -> Column:
    """The first two parts of ``'geo:35.6,139.7'``; null parts if there are fewer."""
    parts = F.split(F.replace(text, F.lit("geo:"), F.lit("")), ",", -1)
    enough = F.size(parts) >= 2
    return F.struct(F.when(enough, F.get(parts, 0)).alias("latitude"), F.when(enough, F.get(parts, 1)).alias("longitude"))


def parse_degrees(text: Column, paired: bool = True) -> Column:
    """``'35.6°, 139.7°'`` to struct(latitude, longitude).

    Every degree sign is removed and the text split on the two-character
    separator comma-space; exactly two numeric parts are required, otherwise
    both values are null.  With ``paired=False`` the two values are left
    unpaired (see ``pair``), which avoids evaluating them twice.
    """
    bare = F.replace(text, F.lit("°"), F.lit(""))
    separators = (F.length(bare) - F.length(F.replace(bare, F.lit(", "), F.lit("")))) / 2
    two = separators == 1
    lat = F.when(two, to_number(F.split_part(bare, F.lit(", "), F.lit(1))))
    lng = F.when(two, to_number(F.split_part(bare, F.lit(", "), F.lit(2))))
    return _pair(F.when(text != "", lat), F.when(text != "", lng), paired)


def parse_geo_uri(text: Column, paired: bool = True) -> Column:
    """``'geo:35.6,139.7'`` to struct(latitude, longitude).

    Every ``geo:`` is removed and the text split on commas; with two or more
    parts the first two must be numeric (an altitude after them is ignored),
    otherwise both values are null.
    """
    parts = F.split(F.replace(text, F.lit("geo:"), F.lit("")), ",", -1)
    enough = F.size(parts) >= 2
    lat = F.when(enough, to_number(F.get(parts, 0)))
    lng = F.when(enough, to_number(F.get(parts, 1)))
    return _pair(F.when(text != "", lat), F.when(text != "", lng), paired)
