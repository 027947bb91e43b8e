"""Row filters over the timeline table.

All are plain ``where`` clauses, so Catalyst pushes them into the Parquet
scan (row-group skipping on coordinates, start_time and username).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.config import LATITUDE_RANGE, LONGITUDE_RANGE


def is_located(lat: Column | None = None, lng: Column | None = None) -> Column:
    """Both coordinates present; no range check."""
    lat = F.col("latitude") if lat is None else lat
    lng = F.col("longitude") if lng is None else lng
    return lat.isNotNull() & lng.isNotNull()


def is_mappable(lat: Column | None = None, lng: Column | None = None) -> Column:
    """Present, in range (NaN is not) and not exactly (0, 0)."""
    lat = F.col("latitude") if lat is None else lat
    lng = F.col("longitude") if lng is None else lng
    return (
        is_located(lat, lng)
        & ~F.isnan(lat)
        & ~F.isnan(lng)
        & lat.between(*LATITUDE_RANGE)
        & lng.between(*LONGITUDE_RANGE)
        & ~((lat == 0) & (lng == 0))
    )


def located(timeline: DataFrame) -> DataFrame:
    return timeline.where(is_located())


def mappable(timeline: DataFrame) -> DataFrame:
    return timeline.where(is_mappable())


def user_list(users: str | None) -> list[str]:
    """Split a comma-separated user list, trimming each name; empty means everyone."""
    if users is None or users == "":
        return []
    return sorted({name.strip() for name in users.split(",")})


def for_users(timeline: DataFrame, users: str | None) -> DataFrame:
    """Rows of the listed users (exact, case-sensitive); an empty list keeps all rows."""
    names = user_list(users)
    if not names:
        return timeline
    return timeline.where(F.col("username").isin(names))


def last_days(timeline: DataFrame, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Rows whose segment started at or after ``as_of - days``; 0 days keeps all rows."""
    if days == 0:
        return timeline
    cutoff = as_of - dt.timedelta(days=days)
    return timeline.where(F.col("start_time") >= F.lit(cutoff))


def between_dates(timeline: DataFrame, start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """Rows with start_time in [start_date 00:00, end_date 00:00] UTC, each bound optional."""
    out = timeline
    if start_date is not None:
        out = out.where(F.col("start_time") >= F.lit(_midnight(start_date)))
    if end_date is not None:
        out = out.where(F.col("start_time") <= F.lit(_midnight(end_date)))
    return out


def _midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
