"""Continuous ingestion of uploaded exports.

Manifest rows, export bodies and display names arrive as three streams, in
any order.  A file waits in a small table until its manifest row, its body
and its owner's name are all there; only the files that became complete are
read and loaded.  Every batch writes the next version of the waiting table
and loads into the timeline under its own run folder, so a batch that is
repeated after a restart takes up what it had done.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.operators import social
from trailmark.plans import ingest
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import RECORD_COLUMNS, TIMELINE_SCHEMA
from trailmark.sources.exports import admit_files
from trailmark.sources.files import exists
from trailmark.sources.tables import table_path
from trailmark.streaming.common import latest_before, run_available, table_stream, versions

_UPLOAD = ["filename", "length", "content_type", "user_id"]
_WAITING = "path string, upload struct<filename:string,length:bigint,content_type:string,user_id:string>, body string"


def _arrivals(spark: SparkSession, paths: dict, max_files_per_trigger: int | None) -> DataFrame:
    """One row per new manifest row, body (with the file that holds it) or display name (without a path)."""
    manifest = table_stream(spark, paths["manifest"], max_files_per_trigger).select("path", F.struct(*_UPLOAD).alias("upload"))
    bodies = table_stream(spark, paths["exports"], max_files_per_trigger).select(
        "path", F.col("_metadata.file_name").alias("body"))
    names = table_stream(spark, paths["usernames"], max_files_per_trigger).select(F.lit(None).cast("string").alias("path"))
    return manifest.unionByName(bodies, allowMissingColumns=True).unionByName(names, allowMissingColumns=True)


def _decisions(waiting: DataFrame, usernames: DataFrame) -> DataFrame:
    """Admission and owner of every waiting file whose manifest row is there."""
    uploads = waiting.where("upload is not null").select("path", "upload.*", "body")
    return social.resolve_owner(admit_files(uploads), usernames).select(*ingest.DECISION_COLUMNS, "body")


def apply_batch(spark: SparkSession, arrivals: DataFrame, batch_id: int, paths: dict, work: str) -> None:
    run, state = f"{work}/loads/batch={batch_id}", f"{work}/waiting"
    waiting = arrivals.where("path is not null").select("path", "upload", "body")
    before = latest_before(spark, state, batch_id)
    if before is not None:
        waiting = waiting.union(spark.read.schema(_WAITING).parquet(f"{state}/v={before}"))
    waiting = waiting.groupBy("path").agg(F.first("upload", True).alias("upload"), F.first("body", True).alias("body"))
    waiting.write.mode("overwrite").parquet(f"{run}/waiting")
    waiting = spark.read.schema(_WAITING).parquet(f"{run}/waiting")
    if not exists(spark, f"{run}/load/_SUCCESS"):
        decided = _decisions(waiting, spark.read.parquet(paths["usernames"]))
        decided.where("not admitted or (not refused and body is not null)").write.mode("overwrite").parquet(f"{run}/complete")
    complete = spark.read.parquet(f"{run}/complete")
    files = [row["body"] for row in complete.where("admitted").select("body").distinct().toLocalIterator()]
    bodies = spark.read.parquet(paths["exports"]).where(F.col("_metadata.file_name").isin(files))
    if not complete.isEmpty():
        ingest.load_files(spark, bodies, complete.drop("body"), run, paths["target"], paths["timeline"])
    waiting.join(complete, "path", "left_anti").write.mode("overwrite").parquet(f"{state}/v={batch_id}")


def run(spark: SparkSession, paths: dict, work: str, max_files_per_trigger: int | None = None) -> None:
    """Process everything available; call again after a restart to resume.

    ``paths`` names the tables ``manifest``, ``exports`` and ``usernames``, the
    ``target`` table to append to and the ``timeline`` whose ids the new ones follow.
    """
    configure(spark)
    writer = _arrivals(spark, paths, max_files_per_trigger).writeStream.foreachBatch(
        lambda df, batch_id: apply_batch(spark, df, batch_id, paths, work))
    run_available(writer, f"{work}/checkpoint")


def report(spark: SparkSession, paths: dict, work: str) -> DataFrame:
    """One row per manifest row that has arrived: the result of its load, or what it still waits for."""
    latest = versions(spark, f"{work}/waiting")[-1]
    waiting = _decisions(spark.read.schema(_WAITING).parquet(f"{work}/waiting/v={latest}"), spark.read.parquet(paths["usernames"]))
    zero = F.lit(0).cast("long")
    waiting = waiting.select(
        "path", "username", F.when(F.col("refused"), "no_username").otherwise("missing_body").alias("reject_reason"),
        F.lit(None).cast("string").alias("format"), zero.alias("records_parsed"), zero.alias("total_records"),
        zero.alias("records_saved"), F.lit(0).alias("errors"), F.lit(0).alias("warnings"), F.lit(False).alias("success"))
    loads = [f"{work}/loads/batch={batch}/ingest_report" for batch in versions(spark, f"{work}/waiting")]
    loads = [path for path in loads if exists(spark, path)]
    return spark.read.parquet(*loads).select(*waiting.columns).unionByName(waiting) if loads else waiting


def loaded_rows(spark: SparkSession, target: str) -> DataFrame:
    """The rows of ``target`` that loads appended, with the file and place they came from."""
    rows = spark.read.schema(ingest.STORED_SCHEMA).parquet(target).where("_source_path is not null")
    return rows.select(F.col("_source_path").alias("path"), F.col("_source_seq").alias("seq"), *RECORD_COLUMNS, "geom")


def stream_ingest_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run continuous ingestion over the upload tables into a new timeline table (twice, as after a restart)."""
    work = new_run_dir(spark, "stream_ingest_exports")
    paths = {
        "manifest": table_path(tables_dir, "upload_manifest"),
        "exports": table_path(tables_dir, "export_files"),
        "usernames": table_path(tables_dir, "usernames"),
        "timeline": table_path(tables_dir, "timeline_data"),
        "target": f"{work}/timeline_data",
    }
    spark.createDataFrame([], TIMELINE_SCHEMA).write.parquet(paths["target"])
    run(spark, paths, work)
    run(spark, paths, work)
    report(spark, paths, work).write.parquet(f"{work}/ingest_report")
    return loaded_rows(spark, paths["target"])
