"""Table maintenance: creating and conforming tables, deleting a user's rows.

Parquet tables have no in-place DELETE.  Deletion writes the surviving rows
as a new version of the table in a fresh folder (a staged copy); readers
switch to it once it is complete, so a failed run never leaves a
half-deleted table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import FOLLOWS_SCHEMA, TIMELINE_SCHEMA
from trailmark.sinks import tables as table_sink
from trailmark.sources.tables import table_path


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hadoop_path)


def ensure_tables(spark: SparkSession, tables_root: str) -> None:
    """Create timeline_data and follows as empty tables when they are absent."""
    for name, schema in (("timeline_data", TIMELINE_SCHEMA), ("follows", FOLLOWS_SCHEMA)):
        path = table_path(tables_root, name)
        if not _exists(spark, path):
            spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def init_tables(spark: SparkSession, tables_dir: str, tables_root: str | None = None) -> DataFrame:
    """Create missing tables (idempotently) and read timeline_data through the current schema.

    ``tables_root`` is where missing tables are created (default: a new run
    folder).  Columns absent from an older table, such as ``geom``, read as
    null without a backfill.
    """
    configure(spark)
    root = tables_root or new_run_dir(spark, "init_tables")
    ensure_tables(spark, root)
    source = tables_dir if _exists(spark, table_path(tables_dir, "timeline_data")) else root
    return spark.read.schema(TIMELINE_SCHEMA).parquet(table_path(source, "timeline_data"))


def delete_user_data(spark: SparkSession, tables_dir: str, users: list[str],
                     out_dir: str | None = None) -> DataFrame:
    """Remove every timeline row of ``users``; report rows per listed name.

    The surviving rows (null usernames included) are written as the new
    timeline table under ``out_dir`` (default: a run folder).
    """
    configure(spark)
    timeline = spark.read.schema(TIMELINE_SCHEMA).parquet(table_path(tables_dir, "timeline_data"))
    listed = spark.createDataFrame([(u,) for u in sorted(set(users))], "username string")
    counts = timeline.join(listed, "username", "left_semi").groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    report = listed.join(counts, "username", "left").select(
        "username", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("count_before"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("deleted"),
    )
    out = out_dir or new_run_dir(spark, "delete_user_data")
    survivors = timeline.join(listed, "username", "left_anti")
    table_sink.write_new(survivors.select(*TIMELINE_SCHEMA.fieldNames()), table_path(out, "timeline_data"))
    table_sink.write_new(report, f"{out}/deletion_report")
    return spark.read.parquet(f"{out}/deletion_report")


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

# For the names 'kumo_walker' and 'no such user'.
DELETE_USER_DATA_SQL = """
SELECT l.username, count(t.id) AS count_before, count(t.id) AS deleted
FROM (VALUES ('kumo_walker'), ('no such user')) AS l(username)
LEFT JOIN timeline_data t ON t.username = l.username GROUP BY l.username
"""

INIT_TABLES_SQL = """
SELECT id, type, start_time, end_time, point_time, latitude, longitude, visit_probability, visit_placeid,
  visit_semantictype, activity_distancemeters, activity_type, activity_probability, username, _gpx_data_source,
  _gpx_track_name, _gpx_elevation, _gpx_speed, _gpx_point_sequence, created_at, geom
FROM timeline_data
"""
