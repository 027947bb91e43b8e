"""Uploaded export documents: reading, admission and dialect detection.

An export is one JSON document per file.  Whole-file JSON cannot be split,
so parallelism comes from the number of files; each document is parsed once
into a VARIANT and the raw text is dropped right after.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark.config import ALLOWED_CONTENT_TYPES, MAX_UPLOAD_BYTES
from trailmark.functions import jsonvalues as J
from trailmark.sources.files import file_system


def relative_path(spark: SparkSession, folder: str) -> Column:
    """Path below ``folder`` of the file that a row was read from."""
    path, system = file_system(spark, folder)
    root = system.makeQualified(path).toUri().getPath().rstrip("/")
    return F.substring(F.url_decode(F.replace(F.parse_url(F.col("_metadata.file_path"), F.lit("PATH")), F.lit("+"), F.lit("%2B"))),
                       len(root) + 2, 1 << 30)


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files below a folder, at any depth, as (path, doc); ``path`` is relative to the folder."""
    files = spark.read.option("recursiveFileLookup", "true").text(folder, wholetext=True)
    return files.select(relative_path(spark, folder).alias("path"), F.col("value").alias("doc"))


def fence(df: DataFrame) -> DataFrame:
    """Stop the optimizer from pushing later filters below this step.

    Filters pushed through a projection have its expressions substituted in,
    so a filter on a column derived from a parsed document would re-run the
    derivation (or the parse), once for every mention.  A non-deterministic
    column in the projection keeps filters above it; a condition that always
    holds keeps that column from being pruned.
    """
    return df.withColumn("_task", F.spark_partition_id()).where(F.col("_task") >= 0).drop("_task")


def spread_documents(exports: DataFrame) -> DataFrame:
    """Give parsing at least one task per core.

    A table stored as a few large row groups arrives in a few partitions,
    and whole documents cannot be split; when the scan yields fewer
    partitions than the cluster has cores, the documents are redistributed
    by path before the CPU-heavy parse.
    """
    cores = exports.sparkSession.sparkContext.defaultParallelism
    if exports.rdd.getNumPartitions() < cores:
        return exports.repartition(cores, "path")
    return exports


def documents_of(exports: DataFrame, owners: DataFrame) -> DataFrame:
    """The documents (path, doc) of the files in ``owners`` (path, username), each with its username."""
    return spread_documents(exports.select("path", "doc")).join(owners.select("path", "username"), "path")


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each document once: path, bytes, json_ok, root, v (VARIANT).

    ``json_ok`` is true when the text is one complete JSON value (NaN and
    infinity literals and repeated keys allowed); ``root`` is 'object',
    'array' or 'scalar' for valid documents.
    """
    parsed = spread_documents(exports.select("path", "doc")).select(
        "path",
        F.octet_length("doc").cast("bigint").alias("bytes"),
        J.parse_document(F.col("doc")).alias("v"),
    )
    return fence(parsed).select(
        "path",
        "bytes",
        F.col("v").isNotNull().alias("json_ok"),
        J.root_kind(F.col("v")).alias("root"),
        "v",
    )


def with_format(parsed: DataFrame) -> DataFrame:
    """Add format: 'malformed', 'iphone', 'android' or 'none'.

    iPhone: a non-empty array whose first (up to) three items are objects and
    whose first item has the key startTime.  Android: an object with the key
    semanticSegments, whatever its value.
    """
    v = F.col("v")
    first, second, third = J.get(v, "$[0]"), J.get(v, "$[1]"), J.get(v, "$[2]")
    leading_objects = J.is_object(first) & (second.isNull() | J.is_object(second)) & (third.isNull() | J.is_object(third))
    iphone = (F.col("root") == "array") & first.isNotNull() & leading_objects & J.get(first, "$.startTime").isNotNull()
    android = (F.col("root") == "object") & J.get(v, "$.semanticSegments").isNotNull()
    fmt = (
        F.when(~F.col("json_ok"), F.lit("malformed"))
        .when(iphone, F.lit("iphone"))
        .when(android, F.lit("android"))
        .otherwise(F.lit("none"))
    )
    return fence(parsed.withColumn("format", fmt))


def with_structure(formatted: DataFrame) -> DataFrame:
    """Add structural errors, warnings and is_valid for valid documents."""
    segments = J.get(F.col("v"), "$.semanticSegments")
    android = F.col("format") == "android"
    # The first element exists only in a non-empty array; only an empty
    # array has the (cheap to compute) type ARRAY<VOID>.
    has_first = J.get(segments, "$[0]").isNotNull()
    empty = ~has_first & (F.schema_of_variant(segments) == "ARRAY<VOID>")
    not_array = ~has_first & ~empty
    errors = F.when(F.col("format") == "none", 1).when(android & not_array, 1).otherwise(0)
    warnings = F.when(android & empty, 1).otherwise(0)
    out = formatted.withColumn("errors", errors.cast("int")).withColumn("warnings", warnings.cast("int"))
    return fence(out.withColumn("is_valid", F.col("errors") == 0))


def admit_files(manifest: DataFrame, fast: bool = False) -> DataFrame:
    """Per upload attempt: admitted flag and the first rule it breaks.

    Standard rules in order: too_large, bad_extension (not .json/.gpx),
    bad_mime (declared type outside the allowed four), unsupported (.gpx).
    The fast path checks only the size and the .json extension.
    """
    name = F.lower(F.col("filename"))
    is_json = F.coalesce(F.endswith(name, F.lit(".json")), F.lit(False))
    is_gpx = F.coalesce(F.endswith(name, F.lit(".gpx")), F.lit(False))
    too_large = F.col("length") > MAX_UPLOAD_BYTES
    if fast:
        reason = F.when(too_large, F.lit("too_large")).when(~is_json, F.lit("bad_extension"))
    else:
        bad_mime = F.col("content_type").isNotNull() & ~F.col("content_type").isin(*ALLOWED_CONTENT_TYPES)
        reason = (
            F.when(too_large, F.lit("too_large"))
            .when(~(is_json | is_gpx), F.lit("bad_extension"))
            .when(bad_mime, F.lit("bad_mime"))
            .when(is_gpx, F.lit("unsupported"))
        )
    return manifest.withColumn("reject_reason", reason).withColumn("admitted", F.col("reject_reason").isNull())
