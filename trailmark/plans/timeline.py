"""Jobs over the stored timeline table: checks, filters, statistics, orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.functions.numbers import round6
from trailmark.functions.text import epoch_seconds, hash_name, plain_name, point_ewkt as ewkt
from trailmark.functions.times import iso_text
from trailmark.operators import filters, ordering, quality, stats
from trailmark.schema import DOUBLE_RECORD_COLUMNS, QUERY_COLUMNS, STRING_RECORD_COLUMNS
from trailmark.sources.tables import read_timeline


def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_timeline(spark, tables_dir)


def latest_start(timeline: DataFrame) -> dt.datetime:
    """The newest segment start in the table: the default as-of instant."""
    # Read as a number: a timestamp would arrive in the time zone of this machine.
    micros = timeline.agg(F.unix_micros(F.max("start_time"))).first()[0]
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros or 0)


# Data-quality flags ---------------------------------------------------------

def check_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_coordinates(_timeline(spark, tables_dir))


def check_probability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_probability(_timeline(spark, tables_dir))


def check_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_distance(_timeline(spark, tables_dir))


# Per-row renderings ---------------------------------------------------------

def blank_to_null(spark: SparkSession, tables_dir: str, zero_as_null: bool = True) -> DataFrame:
    """Empty strings to null; with ``zero_as_null`` also numeric zeros (the standard load)."""
    t = _timeline(spark, tables_dir)
    cols = []
    for name in QUERY_COLUMNS:
        c = F.col(name)
        if name in STRING_RECORD_COLUMNS:
            c = F.nullif(c, F.lit(""))
        elif name in DOUBLE_RECORD_COLUMNS and zero_as_null:
            c = F.when(c != 0, c)
        cols.append(c.alias(name))
    return t.select(*cols)


def point_ewkt(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _timeline(spark, tables_dir)
    return t.select("id", ewkt(F.col("latitude"), F.col("longitude")).alias("geom"))


def iso_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _timeline(spark, tables_dir)
    return t.select(
        "id",
        iso_text(F.col("start_time")).alias("start_text"),
        iso_text(F.col("end_time")).alias("end_text"),
        iso_text(F.col("point_time")).alias("point_text"),
        iso_text(F.col("created_at")).alias("created_text"),
    )


def compact_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = filters.mappable(_timeline(spark, tables_dir))
    return t.select(
        "id",
        round6(F.col("latitude")).alias("lat6"),
        round6(F.col("longitude")).alias("lng6"),
        epoch_seconds(F.col("start_time")).alias("ts"),
    )


def export_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    users = _timeline(spark, tables_dir).select("username").where(F.col("username").isNotNull()).distinct()
    return users.select("username", hash_name(F.col("username")).alias("hash_name"), plain_name(F.col("username")).alias("plain_name"))


# Filters --------------------------------------------------------------------

def located(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.located(_timeline(spark, tables_dir)).select(*QUERY_COLUMNS)


def mappable(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filters.mappable(_timeline(spark, tables_dir)).select(*QUERY_COLUMNS)


def for_users(spark: SparkSession, tables_dir: str, users: str | None = None) -> DataFrame:
    """Rows of a comma-separated user list; of everyone without a list."""
    return filters.for_users(_timeline(spark, tables_dir), users).select(*QUERY_COLUMNS)


def last_days(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None, days: int = 30) -> DataFrame:
    """Rows started within ``days`` before ``as_of`` (default: the newest start in the table)."""
    t = _timeline(spark, tables_dir)
    as_of = as_of or latest_start(t)
    return filters.last_days(t, as_of, days).select(*QUERY_COLUMNS)


def between_dates(spark: SparkSession, tables_dir: str, start_date: dt.date | None = None,
                  end_date: dt.date | None = None) -> DataFrame:
    return filters.between_dates(_timeline(spark, tables_dir), start_date, end_date).select(*QUERY_COLUMNS)


# Statistics -----------------------------------------------------------------

def record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.record_counts(_timeline(spark, tables_dir))


def type_distribution(spark: SparkSession, tables_dir: str, located_only: bool = False) -> DataFrame:
    return stats.type_distribution(_timeline(spark, tables_dir), located_only)


def date_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.date_range(_timeline(spark, tables_dir))


def top_activity_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return stats.top_values(_timeline(spark, tables_dir), "activity_type", k)


def top_visit_types(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return stats.top_values(_timeline(spark, tables_dir), "visit_semantictype", k)


def table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.table_stats(_timeline(spark, tables_dir))


def approx_table_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.approx_table_stats(_timeline(spark, tables_dir))


def coordinate_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.coordinate_quality(_timeline(spark, tables_dir))


def user_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.user_directory(_timeline(spark, tables_dir))


def database_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.database_stats(_timeline(spark, tables_dir))


# Orders, samples and thinning ----------------------------------------------

def latest_records(spark: SparkSession, tables_dir: str, n: int = 1000) -> DataFrame:
    t = _timeline(spark, tables_dir).select("id", "username", "start_time")
    newest = ordering.newest_rows(t, "username", n)
    return newest.select("username", (F.col("position") + 1).cast("int").alias("rank"), "id", "start_time")


def export_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ordering.export_order(_timeline(spark, tables_dir))


def sample_records(spark: SparkSession, tables_dir: str, rate: float = 1.0, seed: int = 42) -> DataFrame:
    return ordering.sample_records(_timeline(spark, tables_dir), rate, seed).select(*QUERY_COLUMNS)


def thin_paths(spark: SparkSession, tables_dir: str, thin_rate: float = 1.0) -> DataFrame:
    return ordering.thin_paths(_timeline(spark, tables_dir), thin_rate)


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

_Q19 = ("id, type, start_time, end_time, point_time, latitude, longitude, visit_probability, visit_placeid, "
        "visit_semantictype, activity_distancemeters, activity_type, activity_probability, username, "
        "_gpx_data_source, _gpx_track_name, _gpx_elevation, _gpx_speed, _gpx_point_sequence")

_MAPPABLE = ("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
             "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
             "AND NOT (latitude = 0 AND longitude = 0)")

CHECK_COORDINATES_SQL = """
SELECT id, CASE WHEN latitude IS NULL OR longitude IS NULL THEN NULL
  WHEN isnan(latitude) OR latitude < -90 OR latitude > 90 THEN 'latitude_out_of_range'
  WHEN isnan(longitude) OR longitude < -180 OR longitude > 180 THEN 'longitude_out_of_range' END AS issue
FROM timeline_data
"""

CHECK_PROBABILITY_SQL = """
SELECT id,
  CASE WHEN visit_probability IS NOT NULL AND (isnan(visit_probability) OR visit_probability < 0 OR visit_probability > 1)
       THEN 'probability_out_of_range' END AS visit_issue,
  CASE WHEN activity_probability IS NOT NULL AND (isnan(activity_probability) OR activity_probability < 0 OR activity_probability > 1)
       THEN 'probability_out_of_range' END AS activity_issue
FROM timeline_data
"""

CHECK_DISTANCE_SQL = """
SELECT id, CASE WHEN activity_distancemeters IS NULL OR isnan(activity_distancemeters) THEN NULL
  WHEN activity_distancemeters < 0 THEN 'negative_distance'
  WHEN activity_distancemeters > 1000000 THEN 'distance_too_far' END AS issue
FROM timeline_data
"""

BLANK_TO_NULL_SQL = """
SELECT id, nullif(type, '') AS type, start_time, end_time, point_time,
  CASE WHEN latitude <> 0 THEN latitude END AS latitude, CASE WHEN longitude <> 0 THEN longitude END AS longitude,
  CASE WHEN visit_probability <> 0 THEN visit_probability END AS visit_probability,
  nullif(visit_placeid, '') AS visit_placeid, nullif(visit_semantictype, '') AS visit_semantictype,
  CASE WHEN activity_distancemeters <> 0 THEN activity_distancemeters END AS activity_distancemeters,
  nullif(activity_type, '') AS activity_type,
  CASE WHEN activity_probability <> 0 THEN activity_probability END AS activity_probability,
  nullif(username, '') AS username, nullif(_gpx_data_source, '') AS _gpx_data_source,
  nullif(_gpx_track_name, '') AS _gpx_track_name,
  CASE WHEN _gpx_elevation <> 0 THEN _gpx_elevation END AS _gpx_elevation,
  CASE WHEN _gpx_speed <> 0 THEN _gpx_speed END AS _gpx_speed, _gpx_point_sequence
FROM timeline_data
"""

LOCATED_SQL = f"SELECT {_Q19} FROM timeline_data WHERE latitude IS NOT NULL AND longitude IS NOT NULL"

MAPPABLE_SQL = f"SELECT {_Q19} FROM timeline_data WHERE {_MAPPABLE}"

# From 2024-03-01 to 2024-06-30.
BETWEEN_DATES_SQL = f"""
SELECT {_Q19} FROM timeline_data
WHERE start_time >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND start_time <= TIMESTAMPTZ '2024-06-30 00:00:00+00'
"""

LAST_DAYS_SQL = f"""
SELECT {_Q19} FROM timeline_data
WHERE start_time >= (SELECT max(start_time) FROM timeline_data) - INTERVAL 30 DAY
"""

RECORD_COUNTS_SQL = "SELECT username, count(*) AS records FROM timeline_data GROUP BY username"

TYPE_DISTRIBUTION_SQL = "SELECT username, type, count(*) AS records FROM timeline_data GROUP BY username, type"

DATE_RANGE_SQL = """
SELECT username, min(start_time) AS first_date, max(start_time) AS last_date FROM timeline_data GROUP BY username
"""


def _top_sql(column: str, k: int = 10) -> str:
    return f"""
SELECT username, CAST(rank AS INTEGER) AS rank, {column}, records FROM (
  SELECT username, {column}, records,
         row_number() OVER (PARTITION BY username ORDER BY records DESC, {column} ASC) AS rank
  FROM (SELECT username, {column}, count(*) AS records FROM timeline_data
        WHERE {column} IS NOT NULL GROUP BY username, {column}))
WHERE rank <= {k}
"""


TOP_ACTIVITY_TYPES_SQL = _top_sql("activity_type")
TOP_VISIT_TYPES_SQL = _top_sql("visit_semantictype")

TABLE_STATS_SQL = "SELECT count(*) AS total_records, count(DISTINCT username) AS distinct_users FROM timeline_data"

COORDINATE_QUALITY_SQL = f"""
SELECT count(*) AS total, count(*) FILTER (WHERE {_MAPPABLE}) AS valid,
       count(*) - count(*) FILTER (WHERE {_MAPPABLE}) AS invalid
FROM timeline_data
"""

USER_DIRECTORY_SQL = """
SELECT username, count(*) AS record_count, min(start_time) AS first_data, max(start_time) AS last_data
FROM timeline_data WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY username
"""

DATABASE_STATS_SQL = f"""
SELECT 'global' AS scope, CAST(NULL AS VARCHAR) AS key,
  count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS record_count,
  count(*) AS total_records, count(*) FILTER (WHERE {_MAPPABLE}) AS valid_coordinates,
  count(*) - count(*) FILTER (WHERE {_MAPPABLE}) AS invalid_coordinates,
  min(start_time) AS earliest, max(start_time) AS latest
FROM timeline_data
UNION ALL
SELECT 'user', username, count(*), NULL, NULL, NULL, NULL, NULL FROM timeline_data
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY username
UNION ALL
SELECT 'type', type, count(*), NULL, NULL, NULL, NULL, NULL FROM timeline_data
WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY type
"""

LATEST_RECORDS_SQL = """
SELECT username, CAST(rank AS INTEGER) AS rank, id, start_time FROM (
  SELECT username, id, start_time,
         row_number() OVER (PARTITION BY username ORDER BY start_time DESC NULLS FIRST, id ASC) AS rank
  FROM timeline_data) WHERE rank <= 1000
"""

EXPORT_ORDER_SQL = """
SELECT id, row_number() OVER (ORDER BY username ASC NULLS LAST, start_time DESC NULLS FIRST, id ASC) - 1 AS position
FROM timeline_data
"""

# For a rate of 0.3.
THIN_PATHS_SQL = """
SELECT id, position, (type IS DISTINCT FROM 'timelinePath') OR position % 3 = 0 AS kept FROM (
  SELECT id, type,
         row_number() OVER (ORDER BY username ASC NULLS LAST, start_time DESC NULLS FIRST, id ASC) - 1 AS position
  FROM timeline_data)
"""

ISO_TIMESTAMPS_SQL = """
SELECT id,
  CASE WHEN start_time IS NULL THEN NULL WHEN microsecond(start_time) % 1000000 = 0
       THEN strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00')
       ELSE strftime(start_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS start_text,
  CASE WHEN end_time IS NULL THEN NULL WHEN microsecond(end_time) % 1000000 = 0
       THEN strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00')
       ELSE strftime(end_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS end_text,
  CASE WHEN point_time IS NULL THEN NULL WHEN microsecond(point_time) % 1000000 = 0
       THEN strftime(point_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00')
       ELSE strftime(point_time AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS point_text,
  CASE WHEN created_at IS NULL THEN NULL WHEN microsecond(created_at) % 1000000 = 0
       THEN strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S+00:00')
       ELSE strftime(created_at AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%f+00:00') END AS created_text
FROM timeline_data
"""

EXPORT_NAMES_SQL = r"""
SELECT username,
  CASE WHEN h = '' OR h = '_' THEN 'user' ELSE h END AS hash_name,
  regexp_replace(username, '[^\p{L}\p{N}_.\-]', '_', 'g') AS plain_name
FROM (SELECT username,
        CASE WHEN regexp_matches(username, '^[\x00-\x7F]*$')
             THEN regexp_replace(username, '[^A-Za-z0-9_.\-]', '_', 'g')
             ELSE 'user_' || substr(md5(username), 1, 8) END AS h
      FROM (SELECT DISTINCT username FROM timeline_data WHERE username IS NOT NULL))
"""
