"""Aggregations over the timeline table.

Every statistic is a single ``groupBy`` (partial aggregation on the map side,
then one shuffle of the partial results), so a user holding a third of all
rows costs one partial row per map task rather than a hot reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmark.operators.filters import is_located, is_mappable


def record_counts(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy("username").agg(F.count(F.lit(1)).alias("records"))


def type_distribution(timeline: DataFrame, located_only: bool = False) -> DataFrame:
    rows = timeline.where(is_located()) if located_only else timeline
    return rows.groupBy("username", "type").agg(F.count(F.lit(1)).alias("records"))


def date_range(timeline: DataFrame) -> DataFrame:
    return timeline.groupBy("username").agg(
        F.min("start_time").alias("first_date"), F.max("start_time").alias("last_date")
    )


def top_values(timeline: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Per user, the k most frequent non-null values of ``column`` with rank 1..k.

    Counts are aggregated first, so the ranking window only sees one row per
    (user, value) pair; ties break by value ascending.
    """
    counts = (
        timeline.where(F.col(column).isNotNull())
        .groupBy("username", column)
        .agg(F.count(F.lit(1)).alias("records"))
    )
    w = Window.partitionBy("username").orderBy(F.col("records").desc(), F.col(column).asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("username", F.col("rank").cast("int"), column, "records")


def table_stats(timeline: DataFrame) -> DataFrame:
    return timeline.agg(
        F.count(F.lit(1)).alias("total_records"), F.count_distinct("username").alias("distinct_users")
    )


def approx_table_stats(timeline: DataFrame, log_entries: int = 14) -> DataFrame:
    """Exact row count and an estimate of distinct usernames, in one scan.

    A theta sketch keeps the 2**log_entries smallest hashes, so fewer names
    are counted exactly, and more with a relative error of about 0.8 %.
    """
    # Sketches leave out empty texts, so every name gets a first letter.
    names = F.theta_sketch_agg(F.concat(F.lit("u"), F.col("username")), log_entries)
    return timeline.agg(
        F.count(F.lit(1)).alias("total_records"), F.theta_sketch_estimate(names).alias("approx_distinct_users"))


def coordinate_quality(timeline: DataFrame) -> DataFrame:
    return timeline.agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_mappable()).alias("valid")
    ).select("total", "valid", (F.col("total") - F.col("valid")).alias("invalid"))


def user_directory(timeline: DataFrame) -> DataFrame:
    return (
        timeline.where(is_located())
        .groupBy("username")
        .agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("start_time").alias("first_data"),
            F.max("start_time").alias("last_data"),
        )
    )


def database_stats(timeline: DataFrame) -> DataFrame:
    """Global quality and date range plus located counts by user and by type.

    One scan: a ``GROUPING SETS`` aggregation over (), (username) and (type).
    """
    rows = timeline.select(
        "username", "type", "start_time",
        is_located().alias("loc"), is_mappable().alias("ok"),
    )
    agg = rows.groupingSets(
        [[], ["username"], ["type"]], "username", "type"
    ).agg(
        F.grouping_id().alias("gid"),
        F.count_if("loc").alias("record_count"),
        F.count(F.lit(1)).alias("total_records"),
        F.count_if("ok").alias("valid_coordinates"),
        F.min("start_time").alias("earliest"),
        F.max("start_time").alias("latest"),
    )
    # grouping_id bits: username is bit 1, type bit 0 (1 = aggregated away).
    scope = F.when(F.col("gid") == 3, F.lit("global")).when(F.col("gid") == 1, F.lit("user")).otherwise(F.lit("type"))
    is_global = F.col("gid") == 3
    out = agg.select(
        scope.alias("scope"),
        F.when(F.col("gid") == 1, F.col("username")).when(F.col("gid") == 2, F.col("type")).alias("key"),
        "record_count",
        F.when(is_global, F.col("total_records")).alias("total_records"),
        F.when(is_global, F.col("valid_coordinates")).alias("valid_coordinates"),
        F.when(is_global, F.col("total_records") - F.col("valid_coordinates")).alias("invalid_coordinates"),
        F.when(is_global, F.col("earliest")).alias("earliest"),
        F.when(is_global, F.col("latest")).alias("latest"),
    )
    return out.where((F.col("scope") == "global") | (F.col("record_count") > 0))
