"""Loading GPX 1.1 track files into the timeline table, beside the JSON exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.functions.text import point_ewkt
from trailmark.operators.quality import coordinate_issue
from trailmark.plans.ingest import assign_ids, claim_ids
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import TIMELINE_COLUMNS, TIMELINE_SCHEMA
from trailmark.sinks import tables as table_sink

# Numbers and times are read as text, so that one bad value doesn't spoil its document.
_POINT = "struct<_lat string, _lon string, ele string, time string>"
_DOCUMENT = f"trk array<struct<name string, trkseg array<struct<trkpt array<{_POINT}>>>>>, malformed string"

LOADED = [
    "username", "type", "start_time", "end_time", "point_time", "latitude", "longitude",
    "_gpx_track_name", "_gpx_elevation", "_gpx_point_sequence",
]


def parse_tracks(documents: DataFrame) -> DataFrame:
    """One row per track point of ``(path, username, doc)`` documents, with its ``issue``, if any.

    A track's segments count as one, and its start and end are the earliest
    and latest time of all its points.  Times without an offset are UTC.  A
    document that isn't XML gives one row with the issue ``malformed_document``.
    """
    parsed = documents.select("path", "username", F.from_xml("doc", _DOCUMENT, {"columnNameOfCorruptRecord": "malformed"}).alias("gpx"))
    # Only what a row needs is beside the arrays when they are exploded, so that no row carries its document or track along.
    tracks = parsed.select("path", "username", "gpx.malformed", "gpx.trk").select(
        "path", "username", "malformed", F.posexplode_outer("trk").alias("track", "trk"))
    segments = F.filter(F.col("trk.trkseg.trkpt"), lambda s: s.isNotNull())
    tracks = tracks.select(
        "path", "username", "track", "malformed", F.col("trk.name").alias("_gpx_track_name"), F.flatten(segments).alias("points"))
    times = F.transform("points", lambda p: p["time"].try_cast("timestamp"))
    tracks = tracks.withColumns({"start_time": F.array_min(times), "end_time": F.array_max(times)})
    points = tracks.select(
        "path", "username", "track", "malformed", "_gpx_track_name", "start_time", "end_time",
        F.posexplode_outer("points").alias("_gpx_point_sequence", "point"),
    ).where(F.col("point").isNotNull() | F.col("malformed").isNotNull())
    rows = points.select(
        "path", "username", F.struct("track", "_gpx_point_sequence").alias("seq"), F.lit("timelinePath").alias("type"),
        "start_time", "end_time", F.col("point.time").try_cast("timestamp").alias("point_time"),
        F.col("point._lat").try_cast("double").alias("latitude"), F.col("point._lon").try_cast("double").alias("longitude"),
        "_gpx_track_name", F.col("point.ele").try_cast("double").alias("_gpx_elevation"), "_gpx_point_sequence", "malformed",
    )
    issue = F.when(F.col("malformed").isNotNull(), "malformed_document").otherwise(
        coordinate_issue(F.col("latitude"), F.col("longitude")))
    return rows.withColumn("issue", issue).drop("malformed")


def ingest_gpx(spark: SparkSession, documents: DataFrame, target_table: str | None = None,
               existing_table: str | None = None) -> DataFrame:
    """Append the track points of GPX documents to a timeline table and return them.

    ``documents`` holds (path, username, doc): a unique path, the owner's
    username and the text.  Rejected points go to ``quarantine`` in the run
    folder with their issue.  Rows are appended last, to ``target_table``
    (default: a new table in the run folder), with ids above those of
    ``existing_table`` (default: the target).
    """
    configure(spark)
    run = new_run_dir(spark, "ingest_gpx")
    target = target_table or f"{run}/timeline_data"
    parse_tracks(documents).write.parquet(f"{run}/staged")
    staged = spark.read.parquet(f"{run}/staged")
    staged.where(F.col("issue").isNotNull()).write.parquet(f"{run}/quarantine")
    accepted = staged.where(F.col("issue").isNull())
    loaded_at = dt.datetime.now(dt.timezone.utc)
    base = claim_ids(spark, target, existing_table, accepted.count())
    stored = assign_ids(accepted, base, loaded_at).withColumn("geom", point_ewkt(F.col("latitude"), F.col("longitude")))
    absent = {f.name: F.lit(None).cast(f.dataType) for f in TIMELINE_SCHEMA if f.name not in stored.columns}
    table_sink.append(stored.withColumns(absent).select(*TIMELINE_COLUMNS), target)
    return spark.read.schema(TIMELINE_SCHEMA).parquet(target).where(F.col("created_at") == F.lit(loaded_at)).select(*LOADED)
