"""Upload ingestion: admission, owner lookup, parsing, validation and append.

Flow per file: manifest admission and owner lookup (small, one row per
upload) are joined to the parsed documents at file level, before any row is
generated; documents are parsed and flattened in the task that read them.
Only id assignment needs a global order, done with distributed positions.
"""

from __future__ import annotations

import datetime as dt
import posixpath
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmark import configure
from trailmark.functions import jsonvalues as J
from trailmark.functions.coords import parse_degrees as degrees_of
from trailmark.functions.coords import parse_geo_uri as geo_of
from trailmark.functions.numbers import to_number as number_of
from trailmark.functions.text import point_ewkt
from trailmark.functions.times import time_fields, utc_from_fields
from trailmark.operators import ordering, quality, social
from trailmark.operators.flatten import candidate_rows, read_documents
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import RECORD_COLUMNS, TIMELINE_SCHEMA
from trailmark.sinks import tables as table_sink
from trailmark.sinks import tsv
from trailmark.sources import exports as src
from trailmark.sources.files import exists
from trailmark.sources.tables import read_table, table_path

_CANDIDATE_OUT = [
    "path", "seq", "type", "start_time", "end_time", "point_time", "latitude", "longitude",
    "visit_probability", "visit_placeid", "visit_semantictype", "activity_distancemeters",
    "activity_type", "activity_probability",
]


# Documents ------------------------------------------------------------------

def parsed_documents(exports: DataFrame, owners: DataFrame | None = None) -> DataFrame:
    """Per file (of ``owners``, if given, with its username): format, structure checks, misshapen and records."""
    documents = src.spread_documents(exports.select("path", "doc")) if owners is None else src.documents_of(exports, owners)
    return read_documents(documents)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return parsed_documents(read_table(spark, tables_dir, "export_files"))


def read_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    parsed = src.parse_exports(read_table(spark, tables_dir, "export_files")).select("path", "bytes", "json_ok", "root")
    manifest = read_table(spark, tables_dir, "upload_manifest").select("path", "user_id")
    return parsed.join(manifest, "path", "left").select("path", "user_id", "bytes", "json_ok", "root")


def detect_format(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    docs = src.with_format(src.parse_exports(read_table(spark, tables_dir, "export_files")))
    return docs.select("path", "format")


def check_structure(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    docs = src.with_structure(src.with_format(src.parse_exports(read_table(spark, tables_dir, "export_files"))))
    return docs.where("json_ok").select("path", "format", "errors", "warnings", "is_valid")


def admit_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = read_table(spark, tables_dir, "upload_manifest")
    return src.admit_files(manifest).select("path", "admitted", "reject_reason")


def resolve_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    manifest = read_table(spark, tables_dir, "upload_manifest").select("path", "user_id")
    names = read_table(spark, tables_dir, "usernames")
    return social.resolve_owner(manifest, names).select("path", "user_id", "username", "refused")


# Candidate rows ---------------------------------------------------------------

def candidates(spark: SparkSession, tables_dir: str, with_raw: bool = False) -> DataFrame:
    """All candidate rows, plus the file's format (and raw texts when asked)."""
    return candidate_rows(_documents(spark, tables_dir), keep=["format"], with_raw=with_raw)


def parse_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = candidates(spark, tables_dir)
    return rows.select(*_CANDIDATE_OUT, F.lit(None).cast("string").alias("username"))


def _dialect_rows(spark, tables_dir, fmt: str, types: list[str], columns: list[str]) -> DataFrame:
    rows = candidates(spark, tables_dir)
    return rows.where((F.col("format") == fmt) & F.col("type").isin(types)).select(*columns)


_BASE = ["path", "seq", "type", "start_time", "end_time"]
_VISIT = _BASE + ["latitude", "longitude", "visit_probability", "visit_placeid", "visit_semantictype"]
_ACTIVITY = _BASE + ["latitude", "longitude", "activity_distancemeters", "activity_type", "activity_probability"]


def android_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dialect_rows(spark, tables_dir, "android", ["timelinePath"], _BASE + ["point_time", "latitude", "longitude"])


def android_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dialect_rows(spark, tables_dir, "android", ["visit"], _VISIT)


def android_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dialect_rows(spark, tables_dir, "android", ["activity_start", "activity_end"], _ACTIVITY)


def iphone_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dialect_rows(spark, tables_dir, "iphone", ["visit"], _VISIT)


def iphone_activities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dialect_rows(spark, tables_dir, "iphone", ["activity_start", "activity_end"], _ACTIVITY)


def normalize_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = candidates(spark, tables_dir, with_raw=True)
    prob = F.coalesce(F.col("visit_probability"), F.col("activity_probability"))
    prob = F.when(F.col("type") == "visit", F.col("visit_probability")).when(
        F.col("type").startswith("activity"), F.col("activity_probability")
    )
    return rows.select(
        "path", "seq", "start_raw", "end_raw", "point_raw", "start_time", "end_time", "point_time",
        "prob_raw", prob.alias("probability"), "distance_raw", F.col("activity_distancemeters").alias("distance"),
    )


def validate_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = quality.validate_records(candidates(spark, tables_dir))
    return rows.select("path", "seq", "issues", "accepted")


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per valid JSON file: structural errors, row warnings per reason, validity (one parse)."""
    configure(spark)
    return summarize_exports(read_table(spark, tables_dir, "export_files"))


def summarize_exports(exports: DataFrame) -> DataFrame:
    """The validation summary of each valid document in ``exports(path, doc)``."""
    rows = candidate_rows(parsed_documents(exports), keep=quality.FILE_FACTS, every_file=True)
    return quality.validation_summary_from(quality.summarize_files(quality.validate_records(rows)))


# Distinct value inventories --------------------------------------------------

def _segments_of_valid(spark: SparkSession, tables_dir: str, formats: list[str]) -> DataFrame:
    docs = src.with_format(src.parse_exports(read_table(spark, tables_dir, "export_files")))
    v = F.col("v")
    segments = (
        F.when(F.col("format") == "android", F.try_variant_get(v, "$.semanticSegments", "array<variant>"))
        .when(F.col("format") == "iphone", F.try_variant_get(v, "$", "array<variant>"))
    )
    return docs.where(F.col("format").isin(formats)).select("format", F.explode(segments).alias("seg"))


def _texts_of(segments: DataFrame, values: list[str], path_value: str | None = None) -> DataFrame:
    """Distinct strings at the JSON paths ``values`` of segments and ``path_value`` of their path elements, in one pass."""
    seg = F.col("seg")
    texts = F.array(*[J.string_value(J.get(seg, value)) for value in values])
    if path_value:
        path = F.try_variant_get(seg, "$.timelinePath", "array<variant>")
        along = F.transform(path, lambda e: J.string_value(J.get(e, path_value)))
        texts = F.concat(texts, F.coalesce(along, F.array().cast("array<string>")))
    return segments.select(F.explode(texts).alias("text")).where(F.col("text").isNotNull()).distinct()


def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct time text and its instant."""
    segments = _segments_of_valid(spark, tables_dir, ["android", "iphone"])
    texts = _texts_of(segments, ["$.startTime", "$.endTime"], "$.time")
    fields = texts.withColumn("fields", time_fields(F.col("text")))
    return fields.select("text", utc_from_fields(F.col("fields")).alias("utc"))


def to_utc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _times(spark, tables_dir)


def check_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _times(spark, tables_dir).select("text", ((F.col("text") == "") | F.col("utc").isNotNull()).alias("ok"))


def to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _texts_of(_segments_of_valid(spark, tables_dir, ["android", "iphone"]), [
        "$.visit.probability", "$.activity.distanceMeters", "$.activity.topCandidate.probability"])
    return texts.select("text", number_of(F.col("text")).alias("value"))


def parse_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _texts_of(_segments_of_valid(spark, tables_dir, ["android"]), [
        "$.visit.topCandidate.placeLocation.latLng", "$.activity.start.latLng", "$.activity.end.latLng"], "$.point")
    parsed = texts.select("text", degrees_of(F.col("text")).alias("p"))
    return parsed.select("text", "p.latitude", "p.longitude")


def parse_geo_uri(spark: SparkSession, tables_dir: str) -> DataFrame:
    texts = _texts_of(_segments_of_valid(spark, tables_dir, ["iphone"]), [
        "$.visit.topCandidate.placeLocation", "$.activity.start", "$.activity.end"])
    parsed = texts.select("text", geo_of(F.col("text")).alias("p"))
    return parsed.select("text", "p.latitude", "p.longitude")


# Ingest ---------------------------------------------------------------------

DECISION_COLUMNS = ["path", "user_id", "admitted", "reject_reason", "username", "refused"]


def file_decisions(spark: SparkSession, tables_dir: str, fast: bool = False) -> DataFrame:
    """Per manifest row: admission, owner and why the file is refused (if it is)."""
    manifest = read_table(spark, tables_dir, "upload_manifest")
    admitted = src.admit_files(manifest, fast=fast)
    owned = social.resolve_owner(admitted, read_table(spark, tables_dir, "usernames"))
    return owned.select(*DECISION_COLUMNS)


def stage_candidates(exports: DataFrame, decisions: DataFrame, path: str) -> None:
    """Parse every loadable file once and write its validated candidate rows.

    Each row carries its file's facts, and a file without candidates gets one
    row with a null ``seq``.  Append, quarantine and report all read this
    table, so documents are parsed a single time.
    """
    loadable = decisions.where(F.col("admitted") & ~F.col("refused")).select("path", "username")
    rows = candidate_rows(parsed_documents(exports, loadable), keep=["username"] + quality.FILE_FACTS, every_file=True)
    staged = quality.validate_records(rows).withColumn("accepted", F.col("accepted") & F.col("seq").isNotNull())
    staged.write.mode("overwrite").parquet(path)


def accepted_rows_from(exports: DataFrame, manifest: DataFrame, usernames: DataFrame, fast: bool = False) -> DataFrame:
    """Accepted load rows (path, seq, record fields, geom) of loadable files."""
    owned = social.resolve_owner(src.admit_files(manifest, fast=fast), usernames)
    loadable = owned.where(F.col("admitted") & ~F.col("refused")).select("path", "username")
    docs = parsed_documents(exports, loadable)
    rows = quality.validate_records(candidate_rows(docs, keep=["username"]))
    return to_load_rows(rows.where("accepted"), zero_as_null=not fast)


def accepted_rows(spark: SparkSession, tables_dir: str, fast: bool = False) -> DataFrame:
    """Accepted load rows of loadable files, computed without staging."""
    configure(spark)
    return accepted_rows_from(
        read_table(spark, tables_dir, "export_files"), read_table(spark, tables_dir, "upload_manifest"),
        read_table(spark, tables_dir, "usernames"), fast,
    )


def to_load_rows(rows: DataFrame, zero_as_null: bool = True, with_geom: bool = True) -> DataFrame:
    """Shape candidate rows as stored: blanks (and zeros) to null, geom, empty GPS columns."""
    cols = []
    for name in ["type", "visit_placeid", "visit_semantictype", "activity_type", "username"]:
        cols.append((name, F.nullif(F.col(name), F.lit(""))))
    numeric = ["latitude", "longitude", "visit_probability", "activity_distancemeters", "activity_probability"]
    for name in numeric:
        c = F.col(name)
        cols.append((name, F.when(c != 0, c) if zero_as_null else c))
    shaped = rows.withColumns(dict(cols))
    shaped = shaped.withColumns({
        "_gpx_data_source": F.lit(None).cast("string"),
        "_gpx_track_name": F.lit(None).cast("string"),
        "_gpx_elevation": F.lit(None).cast("double"),
        "_gpx_speed": F.lit(None).cast("double"),
        "_gpx_point_sequence": F.lit(None).cast("int"),
    })
    if not with_geom:
        return shaped.select("path", "seq", *RECORD_COLUMNS)
    shaped = shaped.withColumn("geom", point_ewkt(F.col("latitude"), F.col("longitude")))
    return shaped.select("path", "seq", *RECORD_COLUMNS, "geom")


_RESERVED_IDS = "_reserved_ids"

# Appended rows keep their source file and position as two extra lineage
# columns; readers using the timeline schema do not see them.
STORED_SCHEMA = T.StructType(
    TIMELINE_SCHEMA.fields + [T.StructField("_source_path", T.StringType()), T.StructField("_source_seq", T.IntegerType())]
)


def largest_id(spark: SparkSession, table: str) -> tuple[int, list[str]]:
    """The largest id stored in a timeline table or reserved for it, and the table's files not seen before.

    Loads reserve their ids in a folder of the table that readers don't see,
    and note there which files they have looked at.  Only the ids of other
    files are read, so rows that foreign jobs appended count whenever they arrive.
    """
    rows, reserved = spark.read.schema(TIMELINE_SCHEMA).parquet(table), 0
    files = {posixpath.basename(unquote(name)) for name in rows.inputFiles()}
    if exists(spark, f"{table}/{_RESERVED_IDS}"):
        kept = spark.read.parquet(f"{table}/{_RESERVED_IDS}")
        reserved = kept.agg(F.max("high")).first()[0]
        files -= {row["file"] for row in kept.select(F.explode("files").alias("file")).distinct().toLocalIterator()}
        rows = rows.where(F.col("_metadata.file_name").isin(sorted(files)))
    return max(rows.agg(F.max("id")).first()[0] or 0, reserved), sorted(files)


def reserve_ids(spark: SparkSession, table: str, high: int, files: list[str]) -> None:
    """Keep the ids up to ``high`` from later loads, which needn't look at ``files`` again."""
    row = spark.createDataFrame([(high, files)], "high bigint, files array<string>")
    row.write.mode("append").parquet(f"{table}/{_RESERVED_IDS}")


def claim_ids(spark: SparkSession, target: str, existing: str | None, count: int) -> int:
    """Reserve ``count`` ids above those of ``target`` and, at its first load, of ``existing``; returns the id before them."""
    base, files = largest_id(spark, target) if exists(spark, target) else (0, [])
    if existing not in (None, target) and not exists(spark, f"{target}/{_RESERVED_IDS}"):
        base = max(base, largest_id(spark, existing)[0])
    reserve_ids(spark, target, base + count, files)
    return base


def assign_ids(rows: DataFrame, base: int, loaded_at: dt.datetime) -> DataFrame:
    """id = ``base`` + 1-based position in (path, seq) order; one shared created_at.

    Rows are numbered within their file, which is of bounded size, and each
    file starts where the one before it ended.
    """
    starts = ordering.running_total(rows.groupBy("path").agg(F.count("*").alias("n")), "path", "n", "start")
    place = F.row_number().over(Window.partitionBy("path").orderBy("seq"))
    return rows.withColumn("place", place).join(starts.select("path", "start"), "path").withColumns({
        "id": F.col("start") + F.col("place") + F.lit(base), "created_at": F.lit(loaded_at),
    }).drop("place", "start")


def load_files(spark: SparkSession, exports: DataFrame, decisions: DataFrame, run: str, target: str,
               existing: str | None = None, fast: bool = False) -> DataFrame:
    """Load the admitted files of ``decisions`` into ``target``; returns this load's stored rows.

    Rejected rows go to ``quarantine`` and one row per file to
    ``ingest_report``, both under ``run``.  Ids follow the largest one of
    ``existing`` (default: the target).  The append comes last: if any step
    fails before it, the table holds none of the load's rows.  Called again with the same ``run``
    after a failure, the load takes up its staged rows and ids and appends
    only what is missing.  Loads into one table must not run at the same time.
    """
    resumed = exists(spark, f"{run}/load/_SUCCESS")
    if not resumed:
        decisions.write.mode("overwrite").parquet(f"{run}/files")
    decisions = spark.read.parquet(f"{run}/files")
    if not resumed:
        stage_candidates(exports, decisions, f"{run}/staged")
    facts = spark.read.parquet(f"{run}/staged")
    rejected = facts.where(~F.col("accepted") & F.col("seq").isNotNull()).select("path", "seq", "type", "issues")
    rejected.write.mode("overwrite").parquet(f"{run}/quarantine")
    _report_from(decisions, quality.summarize_files(facts)).write.mode("overwrite").parquet(f"{run}/ingest_report")
    accepted = to_load_rows(facts.where("accepted"), zero_as_null=not fast, with_geom=False)
    if not resumed:
        base = claim_ids(spark, target, existing, accepted.count())
        plan = spark.createDataFrame([(base, dt.datetime.now(dt.timezone.utc))], "base bigint, loaded_at timestamp")
        plan.write.mode("overwrite").parquet(f"{run}/load")
    plan = spark.read.parquet(f"{run}/load").first()
    loaded_at = plan["loaded_at"].astimezone(dt.timezone.utc)
    numbered = assign_ids(accepted, plan["base"], loaded_at)
    stored = numbered.withColumn("geom", point_ewkt(F.col("latitude"), F.col("longitude"))).select(
        *TIMELINE_SCHEMA.fieldNames(), F.col("path").alias("_source_path"), F.col("seq").alias("_source_seq"))
    if resumed:
        stored = stored.join(_loaded_at(spark, target, loaded_at).select("id"), "id", "left_anti").select(*stored.columns)
    table_sink.append(stored, target)
    return _loaded_at(spark, target, loaded_at).select(
        F.col("_source_path").alias("path"), F.col("_source_seq").alias("seq"), "id", *RECORD_COLUMNS, "geom")


def _loaded_at(spark: SparkSession, target: str, loaded_at: dt.datetime) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(target).where(F.col("created_at") == F.lit(loaded_at))


def load_exports(spark: SparkSession, tables_dir: str, fast: bool = False, target_table: str | None = None) -> DataFrame:
    """Run an upload job over all manifest rows and return this load's stored rows (with path, seq and id).

    Accepted rows are appended to ``target_table`` (default: a new table in
    the run folder, numbered above the source table's largest id).
    """
    configure(spark)
    run = new_run_dir(spark, "fast_ingest" if fast else "ingest")
    return load_files(spark, read_table(spark, tables_dir, "export_files"), file_decisions(spark, tables_dir, fast), run,
                      target_table or f"{run}/timeline_data", target_table or table_path(tables_dir, "timeline_data"), fast)


def ingest_folder(spark: SparkSession, folder: str, usernames: DataFrame, target_table: str | None = None,
                  existing_table: str | None = None) -> DataFrame:
    """Load all export files below ``folder`` into a timeline table, without a manifest.

    The folder that directly holds a file names its account.  Size and owner
    are known from the listing, so files that are refused are never read.
    Rows are appended to ``target_table`` (default: a new table in a run
    folder) with ids above those of ``existing_table`` (default: the target).
    Returns the loaded rows; ``path`` is relative to ``folder``.  Spark
    doesn't list files whose names start with ``_`` or ``.``.
    """
    configure(spark)
    listing = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
               .select(src.relative_path(spark, folder).alias("path"), "length"))
    parts = F.split("path", "/")
    manifest = listing.select(
        "path", "length", F.element_at(parts, -1).alias("filename"), F.lit(None).cast("string").alias("content_type"),
        F.try_element_at(parts, F.lit(-2)).alias("user_id"))
    owned = social.resolve_owner(src.admit_files(manifest, fast=True), usernames).select(*DECISION_COLUMNS)
    exports = src.read_export_files(spark, folder)
    run = new_run_dir(spark, "ingest_folder")
    return load_files(spark, exports, owned, run, target_table or f"{run}/timeline_data", existing_table).drop("id")


def ingest_exports(spark: SparkSession, tables_dir: str, target_table: str | None = None) -> DataFrame:
    """Standard upload job; appends accepted rows and writes quarantine and report tables."""
    return load_exports(spark, tables_dir, False, target_table).drop("id")


def fast_ingest_exports(spark: SparkSession, tables_dir: str, target_table: str | None = None) -> DataFrame:
    """Fast upload job: size and .json admission only, numeric zeros kept."""
    return load_exports(spark, tables_dir, True, target_table).drop("id")


def _report_from(decisions: DataFrame, summary: DataFrame) -> DataFrame:
    """One upload response per file of ``decisions`` from the per-file summary of loadable files."""
    errors, warnings = quality.file_problems()
    files = summary.select(
        "path", "json_ok", "format", "records_parsed", "total_records", errors.alias("errors"), warnings.alias("warnings"))
    out = decisions.join(files, "path", "left")
    reason = (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.col("refused"), F.lit("no_username"))
        .when(F.col("json_ok").isNull(), F.lit("missing_body"))
        .when(~F.col("json_ok"), F.lit("malformed"))
    )
    out = out.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    was_read = ok | (F.col("reason") == "malformed")
    parsed_n = F.when(ok, F.coalesce(F.col("records_parsed"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    total_n = F.when(ok, F.coalesce(F.col("total_records"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    return out.select(
        "path",
        "username",
        F.col("reason").alias("reject_reason"),
        F.when(was_read, F.col("format")).alias("format"),
        parsed_n.alias("records_parsed"),
        total_n.alias("total_records"),
        total_n.alias("records_saved"),
        F.when(ok, F.coalesce(F.col("errors"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("errors"),
        F.when(ok, F.coalesce(F.col("warnings"), F.lit(0))).otherwise(F.lit(0)).cast("int").alias("warnings"),
        (ok & (total_n > 0)).alias("success"),
    )


def ingest_report(spark: SparkSession, tables_dir: str, fast: bool = False) -> DataFrame:
    """Per manifest row: the upload response of the standard (or fast) job."""
    configure(spark)
    decisions = file_decisions(spark, tables_dir, fast)
    loadable = decisions.where(F.col("admitted") & ~F.col("refused"))
    docs = parsed_documents(read_table(spark, tables_dir, "export_files"), loadable)
    rows = quality.validate_records(candidate_rows(docs, keep=quality.FILE_FACTS, every_file=True))
    return _report_from(decisions, quality.summarize_files(rows))


def write_copy_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write accepted ingest rows as bulk-load lines and return (path, seq, line).

    The rows are stored once, so documents are parsed a single time.
    """
    run = new_run_dir(spark, "copy_tsv")
    accepted_rows(spark, tables_dir, fast=False).write.parquet(f"{run}/accepted")
    accepted = spark.read.parquet(f"{run}/accepted")
    tsv.write_lines(accepted, out_dir or f"{run}/lines")
    return accepted.select("path", "seq", tsv.load_line().alias("line"))


def append_timeline(spark: SparkSession, tables_dir: str, target_table: str | None = None) -> DataFrame:
    """Append accepted ingest rows with new ids; returns (path, seq, id) as stored."""
    return load_exports(spark, tables_dir, False, target_table).select("path", "seq", "id")


def upload_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user and record kind: how many rows the uploads yield and over what period.

    Runs the standard upload pipeline from raw documents (admission, owner,
    parsing, validation) without writing, then counts rows and takes the
    first and last segment start per (username, type).
    """
    rows = accepted_rows(spark, tables_dir, fast=False)
    return rows.groupBy("username", "type").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("start_time").alias("first_start"),
        F.max("start_time").alias("last_start"),
    )


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

_FIRST_NAME = """
(SELECT user_id, arg_min(username, id) AS username FROM usernames WHERE user_id IS NOT NULL GROUP BY user_id)
"""

RESOLVE_OWNER_SQL = f"""
SELECT m.path, m.user_id, nullif(n.username, '') AS username, nullif(n.username, '') IS NULL AS refused
FROM upload_manifest m LEFT JOIN {_FIRST_NAME} n ON n.user_id = m.user_id
"""

ADMIT_FILES_SQL = """
SELECT path, reason IS NULL AS admitted, reason AS reject_reason FROM (
  SELECT path, CASE
    WHEN length > 104857600 THEN 'too_large'
    WHEN NOT (coalesce(lower(filename) LIKE '%.json', false) OR coalesce(lower(filename) LIKE '%.gpx', false)) THEN 'bad_extension'
    WHEN content_type IS NOT NULL AND content_type NOT IN ('application/json', 'text/plain', 'application/gpx+xml', 'application/xml') THEN 'bad_mime'
    WHEN coalesce(lower(filename) LIKE '%.gpx', false) THEN 'unsupported' END AS reason
  FROM upload_manifest)
"""

