"""Data-quality predicates and row validation.

Checks run without short-circuiting: one row can raise several reason codes.
NaN fails the coordinate and probability ranges but passes the distance
check: a NaN distance is treated as unknown rather than invalid.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmark.config import LATITUDE_RANGE, LONGITUDE_RANGE, MAX_DISTANCE_METERS, PROBABILITY_RANGE
from trailmark.sources.exports import fence


def _within(x: Column, bounds: tuple[float, float]) -> Column:
    # NaN compares greater than every number in Spark, so test it explicitly.
    return ~F.isnan(x) & (x >= bounds[0]) & (x <= bounds[1])


def coordinate_issue(lat: Column, lng: Column) -> Column:
    """'latitude_out_of_range', then 'longitude_out_of_range'; null passes."""
    located = lat.isNotNull() & lng.isNotNull()
    return (
        F.when(~located, F.lit(None).cast("string"))
        .when(~_within(lat, LATITUDE_RANGE), F.lit("latitude_out_of_range"))
        .when(~_within(lng, LONGITUDE_RANGE), F.lit("longitude_out_of_range"))
    )


def probability_issue(p: Column, code: str = "probability_out_of_range") -> Column:
    """Code when the probability is non-null and outside [0, 1] (NaN fails)."""
    return F.when(p.isNotNull() & ~_within(p, PROBABILITY_RANGE), F.lit(code))


def distance_issue(d: Column) -> Column:
    """'negative_distance' or 'distance_too_far'; null and NaN pass."""
    usable = d.isNotNull() & ~F.isnan(d)
    return F.when(usable & (d < 0), F.lit("negative_distance")).when(usable & (d > MAX_DISTANCE_METERS), F.lit("distance_too_far"))


def check_coordinates(timeline: DataFrame) -> DataFrame:
    return timeline.select("id", coordinate_issue(F.col("latitude"), F.col("longitude")).alias("issue"))


def check_probability(timeline: DataFrame) -> DataFrame:
    return timeline.select(
        "id",
        probability_issue(F.col("visit_probability")).alias("visit_issue"),
        probability_issue(F.col("activity_probability")).alias("activity_issue"),
    )


def check_distance(timeline: DataFrame) -> DataFrame:
    return timeline.select("id", distance_issue(F.col("activity_distancemeters")).alias("issue"))


def row_issues() -> Column:
    """Reason codes of one candidate row, in check order."""
    return F.array_compact(
        F.array(
            coordinate_issue(F.col("latitude"), F.col("longitude")),
            probability_issue(F.col("visit_probability"), "visit_probability_out_of_range"),
            probability_issue(F.col("activity_probability"), "activity_probability_out_of_range"),
            distance_issue(F.col("activity_distancemeters")),
        )
    )


def validate_records(candidates: DataFrame) -> DataFrame:
    """Add ``issues`` (array of reason codes) and ``accepted`` (no issues)."""
    return fence(candidates.withColumn("issues", row_issues())).withColumn("accepted", F.size("issues") == 0)


def validation_summary(structured: DataFrame, validated: DataFrame) -> DataFrame:
    """Per valid JSON file: error and warning counts, rejected rows and counts per reason.

    ``structured`` holds one row per file (format, errors, warnings,
    misshapen); ``validated`` holds the candidate rows with their issues.
    Per-reason counts are aggregated map-side first, so a file with millions
    of rows never gathers its rows in one place.
    """
    per_reason = (
        validated.select("path", F.explode("issues").alias("reason"))
        .groupBy("path", "reason")
        .agg(F.count(F.lit(1)).alias("count"))
        .groupBy("path")
        .agg(
            F.sort_array(F.collect_list(F.struct("reason", "count"))).alias("reasons"),
            F.sum("count").alias("issue_count"),
        )
    )
    rejected = validated.where(~F.col("accepted")).groupBy("path").agg(F.count(F.lit(1)).alias("rejected_rows"))
    files = structured.where("json_ok").select(
        "path",
        (F.col("errors") + F.when(F.col("is_valid") & F.col("misshapen"), 1).otherwise(0)).alias("errors"),
        F.col("warnings").alias("structure_warnings"),
    )
    out = files.join(per_reason, "path", "left").join(rejected, "path", "left")
    return out.select(
        "path",
        F.col("errors").cast("int").alias("errors"),
        (F.col("structure_warnings") + F.coalesce(F.col("issue_count"), F.lit(0))).cast("int").alias("warnings"),
        F.coalesce(F.col("rejected_rows"), F.lit(0)).cast("bigint").alias("rejected_rows"),
        F.coalesce(F.col("reasons"), F.array().cast("array<struct<reason:string,count:bigint>>")).alias("reasons"),
        (F.col("errors") == 0).alias("is_valid"),
    )


FILE_FACTS = ["json_ok", "format", "errors", "warnings", "is_valid", "misshapen"]


def summarize_files(rows: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Per-file counts from validated rows that carry their file's facts.

    ``rows`` holds one row per candidate row (with ``issues`` and
    ``accepted``) plus one row with a null ``seq`` for each file without
    candidates, all carrying the per-file columns in ``FILE_FACTS`` (and
    ``extra``).  One pass over the rows: issues are exploded with their
    position, so a rejected row is counted once (at its first issue) and
    every issue code once; a second, small aggregation folds the reasons.
    Returns path, the facts, records_parsed, total_records, rejected_rows,
    issue_count and reasons.
    """
    facts = FILE_FACTS + (extra or [])
    exploded = rows.select(
        "path", *facts, "seq", "accepted", F.posexplode_outer("issues").alias("pos", "reason")
    )
    per_reason = exploded.groupBy("path", "reason").agg(
        *[F.max(c).alias(c) for c in facts],
        F.count("reason").alias("count"),
        F.count_if(F.col("pos") == 0).alias("rejected"),
        F.count_if(F.col("seq").isNotNull() & F.col("pos").isNull()).alias("clean"),
    )
    per_file = per_reason.groupBy("path").agg(
        *[F.max(c).alias(c) for c in facts],
        F.sum("rejected").alias("rejected_rows"),
        F.sum("clean").alias("total_records"),
        F.sum("count").alias("issue_count"),
        F.sort_array(F.collect_list(F.when(F.col("reason").isNotNull(), F.struct("reason", "count")))).alias("reasons"),
    )
    return per_file.withColumn("records_parsed", F.col("total_records") + F.col("rejected_rows"))


def file_problems() -> tuple[Column, Column]:
    """How many errors and warnings a row of ``summarize_files`` stands for."""
    errors = F.col("errors") + F.when(F.col("is_valid") & F.col("misshapen"), 1).otherwise(0)
    return errors.cast("int"), (F.col("warnings") + F.col("issue_count")).cast("int")


def validation_summary_from(summary: DataFrame) -> DataFrame:
    """Per valid JSON file: errors, warnings, rejected rows, reasons and is_valid."""
    errors, warnings = file_problems()
    return summary.where("json_ok").select(
        "path",
        errors.alias("errors"),
        warnings.alias("warnings"),
        F.col("rejected_rows").cast("bigint").alias("rejected_rows"),
        "reasons",
        (errors == 0).alias("is_valid"),
    )
