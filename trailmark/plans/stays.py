"""Places where users stayed, found from bare track points without recorded visits."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.operators import ordering
from trailmark.operators.filters import is_mappable
from trailmark.plans.movement import EARTH_RADIUS_METERS, great_circle_meters
from trailmark.sources.tables import read_timeline

ORDER = ["time", "latitude", "longitude"]
STAY_SCHEMA = "username string, start_time timestamp, end_time timestamp, latitude double, longitude double, fixes bigint"


def detect_stays(spark: SparkSession, tables_dir: str, radius_meters: float = 500.0, min_seconds: float = 600.0) -> DataFrame:
    """Periods of at least ``min_seconds`` in which a user's path stays within ``radius_meters`` of its first fix.

    A user's fixes are followed in order of time: where the fixes from one on
    stay near it for long enough they form a stay, and the search goes on
    behind them; otherwise it goes on with the next fix.  Equal fixes count once.

    A step of more than twice the radius ends every stay that could reach it,
    so users' histories are cut there and the stretches searched apart.
    """
    configure(spark)
    fixes = read_timeline(spark, tables_dir).where(
        (F.col("type") == "timelinePath") & is_mappable() & F.col("username").isNotNull() & F.col("point_time").isNotNull()
    ).select("username", F.col("point_time").alias("time"), "latitude", "longitude").distinct()
    step = great_circle_meters(*(F.col(c) for c in ("previous.latitude", "previous.longitude", "latitude", "longitude")))
    # One metre more, so that rounding never cuts a stay.
    stretches = ordering.with_stretch(fixes, "username", ORDER, step > 2 * radius_meters + 1)
    rows = stretches.withColumn("begins", F.col("stretch") == F.struct(*ORDER)).repartition("username", "stretch")
    found = rows.sortWithinPartitions("username", *ORDER).select(
        "username", F.unix_micros("time").alias("time"), "latitude", "longitude", "begins")
    return found.mapInArrow(_stay_finder(radius_meters, min_seconds), STAY_SCHEMA)


def _stay_finder(radius_meters: float, min_seconds: float):
    """A search through sorted fixes that remembers no more of them than ``min_seconds`` hold."""
    angle = radius_meters / EARTH_RADIUS_METERS
    limit = 4 * math.sin(angle / 2) ** 2 if angle < math.pi else math.inf  # of the squared straight distance
    enough = min_seconds * 1e6

    def search(rows: dict[str, np.ndarray], complete: bool) -> tuple[list[tuple[int, int, int]], np.ndarray]:
        """Stays as (first row, last row, fixes), and the rows that the next batch still needs."""
        time, size = rows["time"], len(rows["time"])
        lat, lng = np.radians(rows["latitude"]), np.radians(rows["longitude"])
        place = np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)], axis=1)
        borders = np.append(np.flatnonzero(rows["begins"]), size)
        passed = np.append(0, np.cumsum(rows["fixes"]))
        stays, at = [], 0
        while at < size:
            border = borders[np.searchsorted(borders, at, "right")]
            end, block = at + 1, 16
            while end < border:
                far = ((place[end:min(end + block, border)] - place[at]) ** 2).sum(axis=1) > limit
                if far.any():
                    end += int(far.argmax())
                    break
                end, block = end + len(far), 2 * block
            long_enough = time[end - 1] - time[at] >= enough
            if end == size and not complete:
                # A stay that is certain goes on from its first and last fix alone.
                return stays, np.array([at, size - 1]) if long_enough and size - at > 2 else np.arange(at, size)
            if long_enough:
                stays.append((at, end - 1, int(passed[end] - passed[at])))
            at = end if long_enough else at + 1
        return stays, np.arange(0)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] | None = None

        def found(rows: dict[str, np.ndarray], complete: bool) -> pa.RecordBatch:
            nonlocal held
            stays, kept = search(rows, complete)
            held = {name: values[kept] for name, values in rows.items()}
            if len(kept) == 2:  # the last fix also stands for those left out
                held["fixes"][1] = rows["fixes"][kept[0] + 1:].sum()
            first, last, fixes = np.array(stays, np.int64).reshape(-1, 3).T
            instant = pa.timestamp("us", "UTC")
            return pa.RecordBatch.from_pydict({
                "username": pa.array(rows["username"][first], pa.string()),
                "start_time": pa.array(rows["time"][first]).cast(instant), "end_time": pa.array(rows["time"][last]).cast(instant),
                "latitude": rows["latitude"][first], "longitude": rows["longitude"][first], "fixes": fixes})

        for batch in batches:
            rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in batch.schema.names}
            rows["fixes"] = np.ones(batch.num_rows, np.int64)
            if held is not None:
                rows = {name: np.concatenate([held[name], values]) for name, values in rows.items()}
            yield found(rows, complete=False)
        if held is not None and len(held["time"]):
            yield found(held, complete=True)

    return find


# The same result in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

DETECT_STAYS_SQL = """
WITH RECURSIVE fixes AS (
  SELECT DISTINCT username, point_time AS t, latitude, longitude FROM timeline_data
  WHERE type = 'timelinePath' AND username IS NOT NULL AND point_time IS NOT NULL
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY username ORDER BY t, latitude, longitude) AS n,
    count(*) OVER (PARTITION BY username) AS total FROM fixes),
ends AS (
  SELECT a.username, a.n, any_value(a.t) AS t, any_value(a.latitude) AS latitude, any_value(a.longitude) AS longitude,
    coalesce(min(b.n), any_value(a.total) + 1) AS behind
  FROM numbered a LEFT JOIN numbered b ON b.username = a.username AND b.n > a.n
    AND 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
      + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) > 500
  GROUP BY a.username, a.n),
runs AS (
  SELECT e.*, l.t AS until, l.t - e.t >= INTERVAL 600 SECOND AS stays
  FROM ends e JOIN numbered l ON l.username = e.username AND l.n = e.behind - 1),
chain AS (
  SELECT username, n, behind, stays FROM runs WHERE n = 1
  UNION ALL
  SELECT r.username, r.n, r.behind, r.stays FROM chain c JOIN runs r
    ON r.username = c.username AND r.n = CASE WHEN c.stays THEN c.behind ELSE c.n + 1 END)
SELECT username, t AS start_time, until AS end_time, latitude, longitude, behind - n AS fixes
FROM chain JOIN runs USING (username, n, behind, stays) WHERE stays
"""
