"""GeoJSON export jobs.

Every export filters with pushed-down predicates, orders rows with
distributed range-partitioned positions (never one task for the whole
table), renders features per row with native JSON functions and writes
bounded chunks.  Nothing passes through the Spark driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.config import COMPACT_FEATURE_BYTES, EXPORT_SIZE_LIMIT_MB, PRODUCER_TAG
from trailmark.functions.text import hash_name
from trailmark.operators import filters, geojson, ordering
from trailmark.plans.timeline import latest_start
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import QUERY_COLUMNS
from trailmark.sinks import geojson as sink
from trailmark.sources.tables import read_timeline


def _timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return read_timeline(spark, tables_dir)


def _now() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def geojson_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every mappable row as a GeoJSON Point feature with its non-null columns."""
    return geojson.geojson_features(filters.mappable(_timeline(spark, tables_dir)))


def ordered_features(rows: DataFrame, feature) -> DataFrame:
    """Rows in export order with a dense position and their feature text, rendered once and stored."""
    ranked = ordering.positions(rows, ordering.export_sort(), columns=["id", feature.alias("feature")])
    return ranked.select(F.col("position").cast("bigint"), "id", "feature")


def _write(spark: SparkSession, features: DataFrame, out: str, metadata: dict | None = None) -> None:
    chunks = sink.write_collections(features, f"{out}/chunks", metadata=metadata)
    sink.write_manifest(spark, chunks, f"{out}/manifest")


def export_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All mappable rows in export order, written as a chunked FeatureCollection."""
    rows = filters.mappable(_timeline(spark, tables_dir)).select(*QUERY_COLUMNS)
    features = ordered_features(rows, geojson.full_feature())
    total = features.count()
    meta = {"export_time": _now(), "total_features": total, "invalid_records": 0, "producer": PRODUCER_TAG}
    _write(spark, features, new_run_dir(spark, "export_all"), meta)
    return features


def export_thinned(spark: SparkSession, tables_dir: str, thin_rate: float = 1.0,
                   start_date: dt.date | None = None, end_date: dt.date | None = None) -> DataFrame:
    """Mappable rows within the dates, in export order, with path points thinned by ``thin_rate``."""
    rows = filters.between_dates(filters.mappable(_timeline(spark, tables_dir)), start_date, end_date).select(*QUERY_COLUMNS)
    ranked = ordering.positions(rows, ordering.export_sort())
    kept = ranked.where(ordering.thin_flag(F.col("position"), F.col("type"), thin_rate))
    out = new_run_dir(spark, "export_thinned")
    kept.select(F.col("position").cast("bigint"), "id", geojson.full_feature().alias("feature")).write.parquet(f"{out}/features")
    features = spark.read.parquet(f"{out}/features")
    total = ranked.count()
    written = features.count()
    meta = {
        "export_time": _now(), "total_features": written, "invalid_records": 0,
        "thinned_records": total - written, "thin_rate": thin_rate,
        "date_filter": {"start_date": str(start_date) if start_date else None, "end_date": str(end_date) if end_date else None},
        "producer": PRODUCER_TAG,
    }
    _write(spark, features, out, meta)
    return features


def write_user_exports(spark: SparkSession, tables_dir: str, feature, out_dir: str, users: str | None = None,
                       max_features: int = 10000) -> tuple[DataFrame, DataFrame]:
    """Every user's mappable rows, newest first, as GeoJSON files that are valid alone.

    Features are rendered once, when rows are put in order.  A popular user's
    rows lie in many ranges and their text in many files of at most
    ``max_features`` features.  ``users`` (comma-separated) limits the export,
    and the scan, to some users.  Returns the features and the list of files.
    """
    rows = filters.for_users(filters.mappable(_timeline(spark, tables_dir)), users).where(F.col("username").isNotNull())
    ranked = ordering.positions(
        rows.select(*QUERY_COLUMNS), ordering.export_sort(), group="username", group_position="user_position",
        group_size="total_features", columns=["username", "id", feature.alias("feature")])
    features = ranked.select(
        "username", F.col("user_position").cast("bigint").alias("position"), "id", "feature", "total_features")
    files = sink.write_user_chunks(features, f"{out_dir}/users", _now(), max_features)
    sink.write_manifest(spark, files, f"{out_dir}/manifest")
    return features.drop("total_features"), files


def export_user_full(spark: SparkSession, tables_dir: str, users: str | None = None) -> DataFrame:
    """Per user: mappable rows newest first as full features, also written as files per user."""
    return write_user_exports(spark, tables_dir, geojson.full_feature(), new_run_dir(spark, "export_user_full"), users)[0]


def export_user_slim(spark: SparkSession, tables_dir: str, users: str | None = None) -> DataFrame:
    """Per user: mappable rows newest first as slim features, also written as files per user."""
    return write_user_exports(spark, tables_dir, geojson.slim_feature(), new_run_dir(spark, "export_user_slim"), users)[0]


def export_per_user(spark: SparkSession, tables_dir: str, users: str | None = None) -> DataFrame:
    """Write every user's full export at once; returns (username, file_name, features)."""
    out = new_run_dir(spark, "export_per_user")
    _, files = write_user_exports(spark, tables_dir, geojson.full_feature(), out, users)
    return files.where("chunk = 0").select(
        "username", hash_name(F.col("username")).alias("file_name"), F.col("total_features").alias("features"))


def compact_rows(timeline: DataFrame, as_of: dt.datetime, days: int = 30, users: str | None = None,
                 sample_rate: float = 1.0, seed: int = 42) -> DataFrame:
    sampled = ordering.sample_records(timeline, sample_rate, seed)
    return filters.for_users(filters.last_days(filters.mappable(sampled), as_of, days), users)


def export_compact(spark: SparkSession, tables_dir: str, limit: int = 10000, days: int = 30,
                   as_of: dt.datetime | None = None, users: str | None = None, sample_rate: float = 1.0) -> DataFrame:
    """The newest mappable rows across users as minified short-key features (top ``limit``)."""
    timeline = _timeline(spark, tables_dir)
    as_of = as_of or latest_start(timeline)
    rows = compact_rows(timeline, as_of, days, users, sample_rate)
    top = rows.orderBy(*ordering.newest_first()).limit(limit)
    ranked = ordering.positions(top, ordering.newest_first(), columns=["id", geojson.compact_feature().alias("feature")])
    features = ranked.select(F.col("position").cast("bigint"), "id", "feature")
    _write(spark, features, new_run_dir(spark, "export_compact"))
    return features


def estimate_export(spark: SparkSession, tables_dir: str, limit: int = 10000, days: int = 30,
                    as_of: dt.datetime | None = None, users: str | None = None, sample_rate: float = 1.0) -> DataFrame:
    """Record count and size estimate of a compact export, without running it."""
    timeline = _timeline(spark, tables_dir)
    as_of = as_of or latest_start(timeline)
    rows = filters.for_users(filters.last_days(filters.located(timeline), as_of, days), users)
    n = rows.agg(F.count(F.lit(1)).alias("total_available_records"))
    records = F.least(F.floor(F.col("total_available_records") * F.lit(float(sample_rate))), F.lit(limit)).cast("bigint")
    size = F.col("estimated_export_records") * F.lit(COMPACT_FEATURE_BYTES) / F.lit(1048576.0)
    return n.withColumn("estimated_export_records", records).select(
        "total_available_records", "estimated_export_records",
        F.round(size, 1).alias("estimated_size_mb"), (size <= EXPORT_SIZE_LIMIT_MB).alias("within_limit"),
    )


def write_feature_collection(spark: SparkSession, tables_dir: str, max_features: int = 10000) -> DataFrame:
    """Write export_all's features as bounded chunks; one row per chunk."""
    rows = filters.mappable(_timeline(spark, tables_dir)).select(*QUERY_COLUMNS)
    features = ordered_features(rows, geojson.full_feature())
    out = new_run_dir(spark, "feature_collection")
    if features.limit(1).count() == 0:
        chunks = sink.write_empty_chunk(spark, f"{out}/chunks")
    else:
        chunks = sink.write_chunks(features, f"{out}/chunks", max_features)
    sink.write_manifest(spark, chunks, f"{out}/manifest")
    return chunks


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

ESTIMATE_EXPORT_SQL = """
WITH n AS (
  SELECT count(*) AS total_available_records FROM timeline_data
  WHERE latitude IS NOT NULL AND longitude IS NOT NULL
    AND start_time >= (SELECT max(start_time) FROM timeline_data) - INTERVAL 30 DAY),
r AS (SELECT total_available_records, least(floor(total_available_records * 1.0), 10000)::BIGINT AS estimated_export_records FROM n)
SELECT total_available_records, estimated_export_records,
  round(estimated_export_records * 150 / 1048576.0, 1) AS estimated_size_mb,
  estimated_export_records * 150 / 1048576.0 <= 300 AS within_limit
FROM r
"""
