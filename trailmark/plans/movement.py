"""How users spend their days, and where their history moves faster than people can.

Both jobs count a record once however often it was uploaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.config import MAX_DISTANCE_METERS
from trailmark.operators import ordering
from trailmark.operators.filters import is_mappable
from trailmark.sources.tables import read_timeline

EARTH_RADIUS_METERS = 6_371_000
_DAY = 86_400_000_000


def daily_summary(spark: SparkSession, tables_dir: str, utc_offset_hours: int = 9) -> DataFrame:
    """Per user and calendar day: time at places and on the move, places seen and distance travelled.

    Overlapping stays (or moves) count once, and one that runs past midnight
    is divided between its days.  A trip's distance counts on the day it
    starts.  Rows meet by user and day, never a user's whole history.
    """
    configure(spark)
    stays = F.col("type") == "visit"
    distance = F.col("activity_distancemeters")
    records = read_timeline(spark, tables_dir).where(
        F.col("type").isin("visit", "activity_start", "activity_end")
        & F.col("username").isNotNull() & (F.col("end_time") > F.col("start_time"))
    ).select(
        "username", stays.alias("stay"),
        *((F.unix_micros(t) + utc_offset_hours * 3_600_000_000).alias(t) for t in ("start_time", "end_time")),
        F.when(stays, F.nullif("visit_placeid", F.lit(""))).alias("place"),
        F.when(~stays, F.col("activity_type")).alias("activity"),
        F.when(~stays, distance).alias("distance"),
    ).distinct()
    # Day numbers since 1970, rounded down before it too.
    first, last = (F.expr(f"({t} - pmod({t}, {_DAY}L)) div {_DAY}L") for t in ("start_time", "(end_time - 1)"))
    days = records.withColumn("first", first).withColumn("n", F.explode(F.sequence("first", last)))
    parts = days.select(
        "username", "stay", "place", F.date_add(F.lit("1970-01-01").cast("date"), F.col("n").cast("int")).alias("day"),
        F.greatest("start_time", F.col("n") * _DAY).alias("since"),
        F.least("end_time", (F.col("n") + 1) * _DAY).alias("until"),
        F.when((F.col("n") == F.col("first")) & F.col("distance").between(0, MAX_DISTANCE_METERS), F.col("distance")).alias("distance"),
    )
    before = Window.partitionBy("username", "day").orderBy("since").rowsBetween(Window.unboundedPreceding, -1)

    def covered(kind: Column) -> Column:
        """Time that the row adds to what earlier rows of its kind cover."""
        reached = F.max(F.when(kind, F.col("until"))).over(before)
        return F.when(kind, F.greatest(F.col("until") - F.greatest("since", reached), F.lit(0))).otherwise(0)

    added = parts.withColumn("stayed", covered(F.col("stay"))).withColumn("moved", covered(~F.col("stay")))
    return added.groupBy("username", "day").agg(
        (F.sum("stayed") / 1e6).alias("stay_seconds"),
        (F.sum("moved") / 1e6).alias("move_seconds"),
        F.count_distinct("place").alias("places"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("distance_meters"),
    )


def great_circle_meters(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance on a sphere by the haversine formula."""
    lat = F.sin(F.radians(lat2 - lat1) / 2)
    lng = F.sin(F.radians(lng2 - lng1) / 2)
    square = lat * lat + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * lng * lng
    return 2 * EARTH_RADIUS_METERS * F.asin(F.least(F.sqrt(square), F.lit(1.0)))


def position_fixes(timeline: DataFrame) -> DataFrame:
    """Where each user was and when: (username, time, latitude, longitude), equal fixes once.

    Path points and the ends of activities give one fix, visits one at each end.
    """
    times = (
        F.when(F.col("type") == "timelinePath", F.array("point_time"))
        .when(F.col("type") == "activity_start", F.array("start_time"))
        .when(F.col("type") == "activity_end", F.array("end_time"))
        .when(F.col("type") == "visit", F.array("start_time", "end_time"))
    )
    rows = timeline.where(is_mappable() & F.col("username").isNotNull())
    return rows.select("username", F.explode(times).alias("time"), "latitude", "longitude").where(
        F.col("time").isNotNull()).distinct()


def impossible_moves(spark: SparkSession, tables_dir: str, max_speed: float = 300.0) -> DataFrame:
    """Fixes that lie farther from the user's fix before than ``max_speed`` (metres per second) allows.

    They point to bad fixes, wrong times or a username that two people share.
    Two positions at one time are always reported.
    """
    configure(spark)
    order = ["time", "latitude", "longitude"]
    fixes = ordering.with_previous(position_fixes(read_timeline(spark, tables_dir)), "username", order)
    seconds = (F.unix_micros("time") - F.unix_micros("previous_time")) / 1e6
    return fixes.where(F.col("previous").isNotNull()).select(
        "username", *order, *(F.col(f"previous.{name}").alias(f"previous_{name}") for name in order)
    ).withColumn(
        "distance_meters",
        great_circle_meters(*(F.col(c) for c in ("previous_latitude", "previous_longitude", "latitude", "longitude"))),
    ).where((seconds == 0) | (F.col("distance_meters") > max_speed * seconds))


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

# Overlapping records of a day merge into periods; a period starts where no earlier record reaches.
DAILY_SUMMARY_SQL = """
WITH input AS (
  SELECT DISTINCT username, type = 'visit' AS stay, start_time AT TIME ZONE 'UTC' + INTERVAL 9 HOUR AS s,
    end_time AT TIME ZONE 'UTC' + INTERVAL 9 HOUR AS e,
    CASE WHEN type = 'visit' AND visit_placeid <> '' THEN visit_placeid END AS place
  FROM timeline_data
  WHERE type IN ('visit', 'activity_start', 'activity_end') AND username IS NOT NULL AND end_time > start_time),
parts AS (
  SELECT username, stay, place, d::DATE AS day, greatest(s, d) AS s, least(e, d + INTERVAL 1 DAY) AS e
  FROM input, unnest(generate_series(date_trunc('day', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)) AS u(d)),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY username, day, stay ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM parts),
periods AS (
  SELECT *, sum(CASE WHEN reach >= s THEN 0 ELSE 1 END) OVER (PARTITION BY username, day, stay ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS p
  FROM marked),
spans AS (
  SELECT username, day, stay, epoch_us(max(e)) - epoch_us(min(s)) AS span FROM periods GROUP BY username, day, stay, p),
times AS (
  SELECT username, day, coalesce(sum(span) FILTER (stay), 0) / 1e6 AS stay_seconds,
    coalesce(sum(span) FILTER (NOT stay), 0) / 1e6 AS move_seconds FROM spans GROUP BY username, day),
places AS (SELECT username, day, count(DISTINCT place) AS places FROM parts GROUP BY username, day),
trips AS (
  SELECT DISTINCT username, activity_type, start_time, end_time, activity_distancemeters AS m FROM timeline_data
  WHERE type IN ('activity_start', 'activity_end') AND username IS NOT NULL AND end_time > start_time),
distances AS (
  SELECT username, (start_time AT TIME ZONE 'UTC' + INTERVAL 9 HOUR)::DATE AS day,
    sum(CASE WHEN m BETWEEN 0 AND 1000000 AND NOT isnan(m) THEN m ELSE 0 END) AS m FROM trips GROUP BY 1, 2)
SELECT username, day, stay_seconds, move_seconds, places, coalesce(m, 0.0)::DOUBLE AS distance_meters
FROM times JOIN places USING (username, day) LEFT JOIN distances USING (username, day)
"""

IMPOSSIBLE_MOVES_SQL = """
WITH ok AS (
  SELECT * FROM timeline_data
  WHERE username IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND NOT (latitude = 0 AND longitude = 0)),
fixes AS (
  SELECT username, point_time AS time, latitude, longitude FROM ok WHERE type = 'timelinePath'
  UNION SELECT username, start_time, latitude, longitude FROM ok WHERE type IN ('activity_start', 'visit')
  UNION SELECT username, end_time, latitude, longitude FROM ok WHERE type IN ('activity_end', 'visit')),
steps AS (
  SELECT *, lag(time) OVER w AS previous_time, lag(latitude) OVER w AS previous_latitude, lag(longitude) OVER w AS previous_longitude
  FROM fixes WHERE time IS NOT NULL WINDOW w AS (PARTITION BY username ORDER BY time, latitude, longitude)),
measured AS (
  SELECT *, 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(latitude - previous_latitude) / 2), 2)
    + cos(radians(latitude)) * cos(radians(previous_latitude)) * pow(sin(radians(longitude - previous_longitude) / 2), 2))))
    AS distance_meters
  FROM steps WHERE previous_time IS NOT NULL)
SELECT username, time, latitude, longitude, previous_time, previous_latitude, previous_longitude, distance_meters
FROM measured
WHERE time = previous_time OR distance_meters > 300 * ((epoch_us(time) - epoch_us(previous_time)) / 1e6)
"""
