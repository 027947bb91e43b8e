"""Trips, places, map tiles and clean-up of a timeline that holds repeated uploads.

Uploading an export again stores its rows again under new ids.  The figures
here count every trip and visit once, and ``deduplicate_timeline`` removes
the repeated rows for good.  All jobs aggregate on wide keys first, so a user
who holds much of the table is spread over many tasks.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.config import MAX_DISTANCE_METERS
from trailmark.operators.filters import is_mappable
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import TIMELINE_SCHEMA
from trailmark.sinks import tables as table_sink
from trailmark.sources.tables import read_timeline, table_path

MAX_ZOOM = 14


def user_activity_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and activity type: trips, each counted once, and their total distance.

    A trip is stored as a start and an end row with the same times and
    distance.  Distances that are missing or out of range add nothing.
    """
    rows = read_timeline(spark, tables_dir).where(F.col("type").isin("activity_start", "activity_end"))
    trips = rows.select("username", "activity_type", "start_time", "end_time", "activity_distancemeters").distinct()
    distance = F.col("activity_distancemeters")
    return trips.groupBy("username", "activity_type").agg(
        F.count("*").alias("trips"),
        F.sum(F.when(distance.between(0, MAX_DISTANCE_METERS), distance).otherwise(0.0)).alias("distance_meters"),
    )


def place_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and place: visits, each counted once, the time spent there, and the first and last start."""
    rows = read_timeline(spark, tables_dir).where((F.col("type") == "visit") & (F.col("visit_placeid") != ""))
    visits = rows.select("username", "visit_placeid", "start_time", "end_time").distinct()
    stay = F.greatest(F.unix_micros("end_time") - F.unix_micros("start_time"), F.lit(0))
    return visits.groupBy("username", "visit_placeid").agg(
        F.count("*").alias("visits"),
        (F.sum(stay) / 1e6).alias("stay_seconds"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


def map_tiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Points per user and Web Mercator tile, for every zoom from 0 to ``MAX_ZOOM``.

    Rows are counted in the finest tiles; coarser tiles add these up, halving
    the tile numbers once per zoom.  Points beyond the grid count in the
    tile at its edge.
    """
    latitude = F.radians("latitude")
    # At the south pole the sum is zero, which has no logarithm.
    north = F.coalesce(F.log(F.tan(latitude) + 1 / F.cos(latitude)), F.lit(-math.inf))
    size = 1 << MAX_ZOOM

    def tile(place):
        return F.least(F.greatest(F.floor(F.least(place, F.lit(float(size)))), F.lit(0)), F.lit(size - 1)).cast("int")

    finest = read_timeline(spark, tables_dir).where(is_mappable()).groupBy(
        "username",
        tile(size * (F.col("longitude") + 180) / 360).alias("fine_x"),
        tile(size * (1 - north / math.pi) / 2).alias("fine_y"),
    ).agg(F.count("*").alias("n"))
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(MAX_ZOOM))))
    halvings = F.lit(MAX_ZOOM) - F.col("zoom")
    return zooms.groupBy(
        "username", "zoom",
        F.call_function("shiftright", "fine_x", halvings).alias("x"),
        F.call_function("shiftright", "fine_y", halvings).alias("y"),
    ).agg(F.sum("n").alias("points"))


def deduplicate_timeline(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the timeline with one row of each record, the one with the smallest id.

    Rows are copies when they agree in everything but id, load time and the
    derived ``geom``.  The new table goes to ``out_dir`` (default: a run
    folder); returned are the ids that stay and how many copies each had.
    """
    stored = TIMELINE_SCHEMA.fieldNames()
    content = [name for name in stored if name not in ("id", "created_at", "geom")]
    first = read_timeline(spark, tables_dir).groupBy(*content).agg(
        F.min(F.struct(*stored)).alias("first"), F.count("*").alias("_copies"))
    table = table_path(out_dir or new_run_dir(spark, "deduplicate_timeline"), "timeline_data")
    table_sink.write_new(first.select("first.*", "_copies"), table)
    return spark.read.parquet(table).select("id", F.col("_copies").alias("copies"))


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

USER_ACTIVITY_DISTANCE_SQL = """
SELECT username, activity_type, count(*) AS trips,
  sum(CASE WHEN activity_distancemeters BETWEEN 0 AND 1000000 AND NOT isnan(activity_distancemeters) THEN activity_distancemeters ELSE 0 END) AS distance_meters
FROM (SELECT DISTINCT username, activity_type, start_time, end_time, activity_distancemeters
      FROM timeline_data WHERE type IN ('activity_start', 'activity_end'))
GROUP BY username, activity_type
"""

PLACE_HISTORY_SQL = """
SELECT username, visit_placeid, count(*) AS visits,
  sum(greatest(coalesce(epoch_us(end_time) - epoch_us(start_time), 0), 0)) / 1e6 AS stay_seconds,
  min(start_time) AS first_start, max(start_time) AS last_start
FROM (SELECT DISTINCT username, visit_placeid, start_time, end_time
      FROM timeline_data WHERE type = 'visit' AND visit_placeid <> '')
GROUP BY username, visit_placeid
"""

MAP_TILES_SQL = """
WITH points AS (
  SELECT username, longitude AS lng, radians(latitude) AS p FROM timeline_data
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
placed AS (
  SELECT username, z.zoom, floor(2 ** z.zoom * (lng + 180) / 360) AS x,
    floor(2 ** z.zoom * (1 - ln(greatest(tan(p) + 1 / cos(p), 1e-300)) / pi()) / 2) AS y
  FROM points, range(0, 15) AS z(zoom))
SELECT username, zoom, greatest(least(x, 2 ** zoom - 1), 0) AS x, greatest(least(y, 2 ** zoom - 1), 0) AS y, count(*) AS points
FROM placed GROUP BY ALL
"""

DEDUPLICATE_TIMELINE_SQL = """
SELECT min(id) AS id, count(*) AS copies FROM timeline_data
GROUP BY type, start_time, end_time, point_time, latitude, longitude, visit_probability, visit_placeid,
  visit_semantictype, activity_distancemeters, activity_type, activity_probability, username, _gpx_data_source,
  _gpx_track_name, _gpx_elevation, _gpx_speed, _gpx_point_sequence
"""
