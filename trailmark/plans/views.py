"""Jobs answering view requests: who may see whose timeline, and what they see.

Requests are authorised with one-hop joins on the follow edges.  Per-target
statistics are aggregated once per distinct target (partial aggregation
first, so a popular user is not a hot reducer) and joined back to requests.

The jobs answer every stored request at once.  Given a ``question``, a pair of
viewer and target (no target: the viewer's own timeline), they answer that
one alone, with a null request_id, and read only the target's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.config import BROADCAST_ROW_LIMIT
from trailmark.operators import ordering, social
from trailmark.operators.filters import is_located, is_mappable
from trailmark.schema import QUERY_COLUMNS
from trailmark.sources.tables import read_follows, read_table, read_timeline


Question = tuple[str, str | None]


def _requests(spark: SparkSession, tables_dir: str, empty_is_self: bool, question: Question | None = None) -> DataFrame:
    configure(spark)
    requests = read_table(spark, tables_dir, "view_requests").select("request_id", "viewer", "target")
    if question:
        requests = spark.createDataFrame([(None, *question)], requests.schema)
    return social.authorize(requests, read_follows(spark, tables_dir), empty_is_self=empty_is_self)


def _asked_timeline(spark: SparkSession, tables_dir: str, question: Question | None) -> DataFrame:
    """The timeline, or the rows of the one user in question."""
    timeline = read_timeline(spark, tables_dir)
    if question:
        viewer, target = question
        timeline = timeline.where(F.col("username") == (target or viewer))
    return timeline


def visible_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: the effective target, whether it is allowed and how many rows it grants."""
    req = _requests(spark, tables_dir, empty_is_self=False)
    counts = read_timeline(spark, tables_dir).groupBy(F.col("username").alias("eff_target")).agg(
        F.count(F.lit(1)).alias("n")
    )
    out = req.join(counts, "eff_target", "left")
    return out.select(
        "request_id", F.col("eff_target").alias("target"), "allowed",
        F.when(F.col("allowed"), F.coalesce(F.col("n"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("visible_rows"),
    )


def _per_user_counts(timeline: DataFrame, kinds: dict) -> DataFrame:
    """One scan and one shuffle: row counts per (user, kind, value) plus start-time bounds.

    ``kinds`` maps a kind name to the column whose values are counted, or to
    a (column, condition) pair when only some rows count for that kind.
    Partial aggregation runs before the shuffle, so a user with a third of
    all rows costs one partial row per task and value.
    """
    items = []
    for k, spec in kinds.items():
        column, condition = spec if isinstance(spec, tuple) else (spec, F.lit(True))
        items.append(F.struct(F.lit(k).alias("kind"), F.col(column).cast("string").alias("value"), condition.alias("use")))
    entries = F.filter(F.array(*items), lambda e: e["use"])
    exploded = timeline.select("username", "start_time", F.inline(entries)).drop("use")
    return exploded.groupBy("username", "kind", "value").agg(
        F.count(F.lit(1)).alias("count"), F.min("start_time").alias("first"), F.max("start_time").alias("last")
    )


def _ranked(kind: str, name: str, keep_null: bool = False):
    """Aggregate collecting (value, count) pairs of one kind, count descending then value ascending."""
    use = F.col("kind") == kind
    if not keep_null:
        use = use & F.col("value").isNotNull()
    item = F.struct((-F.col("count")).alias("neg"), F.col("value"), F.col("count"))
    return F.sort_array(F.collect_list(F.when(use, item)))


def _pairs(sorted_items, name: str, k: int | None = None):
    items = F.slice(sorted_items, 1, k) if k else sorted_items
    return F.transform(items, lambda x: F.struct(x["value"].alias(name), x["count"].alias("count")))


def timeline_summary(spark: SparkSession, tables_dir: str, k: int = 10, question: Question | None = None) -> DataFrame:
    """Per request: record count, type counts, date range and top types of the target, if allowed.

    Statistics come from one scan: counts per (user, kind, value), folded
    per user in a second small aggregation, then joined to the requests.
    """
    req = _requests(spark, tables_dir, empty_is_self=True, question=question)
    timeline = _asked_timeline(spark, tables_dir, question).select(
        "username", "type", "start_time", "activity_type", "visit_semantictype")
    counts = _per_user_counts(timeline, {"type": "type", "act": "activity_type", "visit": "visit_semantictype"})
    is_type = F.col("kind") == "type"
    stats = counts.groupBy(F.col("username").alias("eff_target")).agg(
        F.sum(F.when(is_type, F.col("count"))).alias("total_records"),
        F.min(F.when(is_type, F.col("first"))).alias("first_date"),
        F.max(F.when(is_type, F.col("last"))).alias("last_date"),
        _ranked("type", "type", keep_null=True).alias("_types"),
        _ranked("act", "value").alias("_acts"),
        _ranked("visit", "value").alias("_visits"),
    ).select(
        "eff_target", "total_records", "first_date", "last_date",
        _pairs(F.col("_types"), "type").alias("types"),
        _pairs(F.col("_acts"), "value", k).alias("top_activities"),
        _pairs(F.col("_visits"), "value", k).alias("top_visits"),
    )
    out = req.join(stats, "eff_target", "left")
    allowed = F.col("allowed")
    empty_types = F.array().cast("array<struct<type:string,count:bigint>>")
    empty_top = F.array().cast("array<struct<value:string,count:bigint>>")
    return out.select(
        "request_id", F.col("eff_target").alias("target"), "allowed",
        F.when(allowed, F.coalesce(F.col("total_records"), F.lit(0))).cast("bigint").alias("total_records"),
        F.when(allowed, F.coalesce(F.col("types"), empty_types)).alias("types"),
        F.when(allowed, F.col("first_date")).alias("first_date"),
        F.when(allowed, F.col("last_date")).alias("last_date"),
        F.when(allowed, F.coalesce(F.col("top_activities"), empty_top)).alias("top_activities"),
        F.when(allowed, F.coalesce(F.col("top_visits"), empty_top)).alias("top_visits"),
    )


def map_stats(spark: SparkSession, tables_dir: str, question: Question | None = None) -> DataFrame:
    """Per request: located-row count and type counts, and the date range over all rows."""
    req = _requests(spark, tables_dir, empty_is_self=True, question=question)
    timeline = _asked_timeline(spark, tables_dir, question).select("username", "start_time", "type", is_located().alias("loc"))
    counts = _per_user_counts(timeline, {"all": "loc", "loc": ("type", F.col("loc"))})
    is_all = F.col("kind") == "all"
    stats = counts.groupBy(F.col("username").alias("eff_target")).agg(
        F.sum(F.when(is_all & (F.col("value") == "true"), F.col("count"))).alias("located_records"),
        F.min(F.when(is_all, F.col("first"))).alias("first_date"),
        F.max(F.when(is_all, F.col("last"))).alias("last_date"),
        _ranked("loc", "type", keep_null=True).alias("_types"),
    ).select("eff_target", "located_records", "first_date", "last_date", _pairs(F.col("_types"), "type").alias("types"))
    out = req.join(stats, "eff_target", "left")
    allowed = F.col("allowed")
    empty_types = F.array().cast("array<struct<type:string,count:bigint>>")
    return out.select(
        "request_id", F.col("eff_target").alias("target"), "allowed",
        F.when(allowed, F.coalesce(F.col("located_records"), F.lit(0))).cast("bigint").alias("located_records"),
        F.when(allowed, F.coalesce(F.col("types"), empty_types)).alias("types"),
        F.when(allowed, F.col("first_date")).alias("first_date"),
        F.when(allowed, F.col("last_date")).alias("last_date"),
    )


def _targets_rows(req: DataFrame, timeline: DataFrame) -> DataFrame:
    """Timeline rows of the distinct allowed targets.

    The target list is bounded by the number of requests; it is broadcast
    after a size check, so the timeline is filtered where it is read.
    """
    targets = req.where("allowed").select("eff_target").distinct()
    if targets.count() <= BROADCAST_ROW_LIMIT:
        targets = F.broadcast(targets)
    rows = timeline.withColumn("eff_target", F.col("username"))
    return rows.join(targets, "eff_target", "left_semi")


def map_points(spark: SparkSession, tables_dir: str, limit: int | None = None,
               question: Question | None = None) -> DataFrame:
    """For each allowed target, its mappable points newest first in the light map format."""
    req = _requests(spark, tables_dir, empty_is_self=True, question=question)
    timeline = _asked_timeline(spark, tables_dir, question).where(is_mappable()).select(
        "id", "username", "type", "start_time", "latitude", "longitude", "visit_semantictype", "activity_type")
    rows = _targets_rows(req, timeline)
    ranked = ordering.newest_rows(rows, "eff_target", limit or None)
    return ranked.select(
        F.col("eff_target").alias("target"), F.col("position").cast("int"), "id",
        F.col("latitude").alias("lat"), F.col("longitude").alias("lng"), "type", F.col("start_time").alias("time"),
        F.nullif(F.col("visit_semantictype"), F.lit("")).alias("semantic"),
        F.nullif(F.col("activity_type"), F.lit("")).alias("activity"),
    )


def timeline_page(spark: SparkSession, tables_dir: str, limit: int = 1000, offset: int = 0,
                  question: Question | None = None) -> DataFrame:
    """For each allowed target, one page of its rows (all columns), newest first."""
    if limit == 0:
        configure(spark)
        empty = read_timeline(spark, tables_dir).select(*QUERY_COLUMNS).limit(0)
        return empty.select(F.col("username").alias("target"), F.lit(0).alias("position"), *QUERY_COLUMNS)
    req = _requests(spark, tables_dir, empty_is_self=True, question=question)
    rows = _targets_rows(req, _asked_timeline(spark, tables_dir, question).select(*QUERY_COLUMNS))
    ranked = ordering.newest_rows(rows, "eff_target", limit, offset)
    return ranked.select(F.col("eff_target").alias("target"), F.col("position").cast("int"), *QUERY_COLUMNS)


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

def _authorized_sql(empty_is_self: bool) -> str:
    missing = "target IS NULL OR target = ''" if empty_is_self else "target IS NULL"
    return f"""
WITH req AS (
  SELECT request_id, viewer, coalesce(target, viewer) AS t,
         CASE WHEN {missing} THEN viewer ELSE target END AS eff_target FROM view_requests),
auth AS (
  SELECT request_id, viewer, eff_target,
    coalesce(viewer IS NOT NULL AND (t = viewer OR (
      EXISTS (SELECT 1 FROM follows f WHERE f.follower_username = viewer AND f.followed_username = t) AND
      EXISTS (SELECT 1 FROM follows f WHERE f.follower_username = t AND f.followed_username = viewer))), false)
      AS allowed
  FROM req)"""


VISIBLE_TIMELINE_SQL = _authorized_sql(False) + """
SELECT a.request_id, a.eff_target AS target, a.allowed,
  CASE WHEN a.allowed THEN coalesce(c.n, 0) ELSE 0 END AS visible_rows
FROM auth a LEFT JOIN (SELECT username, count(*) AS n FROM timeline_data GROUP BY username) c ON c.username = a.eff_target
"""

TIMELINE_SUMMARY_SQL = _authorized_sql(True) + """,
tot AS (SELECT username, count(*) AS n, min(start_time) AS first_date, max(start_time) AS last_date
        FROM timeline_data GROUP BY username),
typ AS (SELECT username, list(struct_pack(type := type, count := c) ORDER BY c DESC, type ASC NULLS FIRST) AS types
        FROM (SELECT username, type, count(*) AS c FROM timeline_data GROUP BY username, type) GROUP BY username),
act AS (SELECT username, list(struct_pack(value := v, count := c) ORDER BY c DESC, v ASC)[1:10] AS top
        FROM (SELECT username, activity_type AS v, count(*) AS c FROM timeline_data
              WHERE activity_type IS NOT NULL GROUP BY 1, 2) GROUP BY username),
vis AS (SELECT username, list(struct_pack(value := v, count := c) ORDER BY c DESC, v ASC)[1:10] AS top
        FROM (SELECT username, visit_semantictype AS v, count(*) AS c FROM timeline_data
              WHERE visit_semantictype IS NOT NULL GROUP BY 1, 2) GROUP BY username)
SELECT a.request_id, a.eff_target AS target, a.allowed,
  CASE WHEN a.allowed THEN coalesce(tot.n, 0) END AS total_records,
  CASE WHEN a.allowed THEN coalesce(typ.types, []) END AS types,
  CASE WHEN a.allowed THEN tot.first_date END AS first_date,
  CASE WHEN a.allowed THEN tot.last_date END AS last_date,
  CASE WHEN a.allowed THEN coalesce(act.top, []) END AS top_activities,
  CASE WHEN a.allowed THEN coalesce(vis.top, []) END AS top_visits
FROM auth a LEFT JOIN tot ON tot.username = a.eff_target LEFT JOIN typ ON typ.username = a.eff_target
LEFT JOIN act ON act.username = a.eff_target LEFT JOIN vis ON vis.username = a.eff_target
"""

MAP_STATS_SQL = _authorized_sql(True) + """,
tot AS (SELECT username, count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS n,
          min(start_time) AS first_date, max(start_time) AS last_date FROM timeline_data GROUP BY username),
typ AS (SELECT username, list(struct_pack(type := type, count := c) ORDER BY c DESC, type ASC NULLS FIRST) AS types
        FROM (SELECT username, type, count(*) AS c FROM timeline_data
              WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY username, type) GROUP BY username)
SELECT a.request_id, a.eff_target AS target, a.allowed,
  CASE WHEN a.allowed THEN coalesce(tot.n, 0) END AS located_records,
  CASE WHEN a.allowed THEN coalesce(typ.types, []) END AS types,
  CASE WHEN a.allowed THEN tot.first_date END AS first_date,
  CASE WHEN a.allowed THEN tot.last_date END AS last_date
FROM auth a LEFT JOIN tot ON tot.username = a.eff_target LEFT JOIN typ ON typ.username = a.eff_target
"""

_MAPPABLE = ("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
             "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 "
             "AND NOT (latitude = 0 AND longitude = 0)")

MAP_POINTS_SQL = _authorized_sql(True) + f"""
SELECT username AS target, CAST(position AS INTEGER) AS position, id, latitude AS lat, longitude AS lng, type,
       start_time AS time, nullif(visit_semantictype, '') AS semantic, nullif(activity_type, '') AS activity
FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY start_time DESC NULLS FIRST, id) - 1 AS position
      FROM timeline_data WHERE {_MAPPABLE}
        AND username IN (SELECT eff_target FROM auth WHERE allowed))
"""

TIMELINE_PAGE_SQL = _authorized_sql(True) + """
SELECT username AS target, CAST(position AS INTEGER) AS position, id, type, start_time, end_time, point_time,
  latitude, longitude, visit_probability, visit_placeid, visit_semantictype, activity_distancemeters, activity_type,
  activity_probability, username, _gpx_data_source, _gpx_track_name, _gpx_elevation, _gpx_speed, _gpx_point_sequence
FROM (SELECT *, row_number() OVER (PARTITION BY username ORDER BY start_time DESC NULLS FIRST, id) - 1 AS position
      FROM timeline_data WHERE username IN (SELECT eff_target FROM auth WHERE allowed))
WHERE position < 1000
"""
