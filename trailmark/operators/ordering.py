"""Total orders, dense positions, per-user top rows, sampling and thinning.

Dense positions in a total order are computed without funnelling rows
through one task: rows are range-partitioned on the sort keys (so a user
holding a third of the table is spread over many partitions), sorted within
each partition, and tagged with their index inside the partition.  A small
table of per-partition (and per-user chunk) counts then gives every
partition its starting offset.  The tagged rows are checkpointed to the
session's checkpoint directory so both passes see identical partitions and
a lost executor cannot change the numbering.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmark.config import BROADCAST_ROW_LIMIT

_LOCAL_BITS = 33


def newest_first() -> list[Column]:
    """start_time descending with nulls first, then id ascending."""
    return [F.col("start_time").desc_nulls_first(), F.col("id").asc()]


def export_sort() -> list[Column]:
    """username ascending (nulls last), then newest first."""
    return [F.col("username").asc_nulls_last()] + newest_first()


def require_checkpoint_dir(spark) -> str:
    """The shared checkpoint folder named by the session (``spark.checkpoint.dir``).

    When the session names none, a ``checkpoints`` folder under the job
    output root is used.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        # Unset: fall back to a folder beside the job outputs, which live in
        # the session's (shared) warehouse location.
        from trailmark.plans.workspace import output_root

        configured = f"{output_root(spark)}/checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def _partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _join_small(big: DataFrame, small: DataFrame, on: list[str]) -> DataFrame:
    """Join with ``small`` broadcast only when its row count is under the limit."""
    if small.count() <= BROADCAST_ROW_LIMIT:
        small = F.broadcast(small)
    return big.join(small, on, "inner")


def positions(df: DataFrame, order: list[Column], group: str | None = None, position: str = "position",
              group_position: str = "group_position", partitions: int | None = None,
              columns: list[str | Column] | None = None, group_size: str | None = None) -> DataFrame:
    """Add a dense 0-based ``position`` in the total order ``order``.

    With ``group`` (which must lead ``order``), also add ``group_position``,
    the 0-based position of the row inside its group, and, if named,
    ``group_size``, the number of its rows.  ``order`` must be a total order
    (end with a unique key).  ``columns`` are computed once, after sorting,
    and replace the columns of ``df``; they must hold ``group``.
    """
    spark = df.sparkSession
    folder = f"{require_checkpoint_dir(spark)}/positions-{uuid.uuid4().hex}"
    n = _partitions(df, partitions)
    (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pid", F.shiftright("_mid", _LOCAL_BITS))
        .withColumn("_local", F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1))
        .select(*(columns or df.columns), "_pid", "_local")
        .write.parquet(folder)
    )
    # The tagged rows are read back from the written table, so the numbering
    # is computed once and survives lost executors.
    tagged = spark.read.parquet(folder)
    keys = ["_pid"] + ([group] if group else [])
    chunks = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_chunk_local"))
    per_part = chunks.groupBy("_pid").agg(F.sum("_n").alias("_pn"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_poff"))
    chunks = chunks.join(F.broadcast(offsets), "_pid")
    chunks = chunks.withColumn("_chunk_start", F.col("_poff") + F.col("_chunk_local"))
    if group:
        whole = Window.partitionBy(F.col(group))
        chunks = chunks.withColumn("_group_start", F.min("_chunk_start").over(whole))
        if group_size:
            chunks = chunks.withColumn(group_size, F.sum("_n").over(whole))
    chunks = chunks.drop("_n", "_poff")
    # Starts are stored too, so that reading the result again doesn't count all rows again.
    chunks.write.parquet(f"{folder}-starts")
    chunks = spark.read.parquet(f"{folder}-starts")
    # Null group keys must match their chunk too, so join on a null-safe key.
    if group:
        chunks = chunks.withColumnRenamed(group, "_gkey")
        joined = _join_small_nullsafe(tagged, chunks, group)
    else:
        joined = _join_small(tagged, chunks, ["_pid"])
    out = joined.withColumn(position, F.col("_chunk_start") + F.col("_local") - F.col("_chunk_local"))
    if group:
        out = out.withColumn(group_position, F.col(position) - F.col("_group_start"))
    return out.drop("_pid", "_local", "_chunk_local", "_chunk_start", "_group_start", "_gkey")


def running_total(df: DataFrame, order: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over all rows before each one in the order of the unique column ``order``.

    Rows are range-partitioned and written once; every range then starts at
    the total of those before it, of which there is one row each.
    """
    spark = df.sparkSession
    folder = f"{require_checkpoint_dir(spark)}/ranges-{uuid.uuid4().hex}"
    df.repartitionByRange(_partitions(df, None), order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy("_range").agg(F.sum(value).alias("_sum")).select("_range", F.sum("_sum").over(before).alias("_start"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    return rows.withColumn("_within", F.sum(value).over(within)).join(F.broadcast(starts), "_range").withColumn(
        total, F.coalesce("_start", zero) + F.coalesce("_within", zero)).drop("_range", "_within", "_start")


def _join_small_nullsafe(tagged: DataFrame, chunks: DataFrame, group: str) -> DataFrame:
    if chunks.count() <= BROADCAST_ROW_LIMIT:
        chunks = F.broadcast(chunks)
    cond = (tagged["_pid"] == chunks["_pid"]) & tagged[group].eqNullSafe(chunks["_gkey"])
    return tagged.join(chunks, cond, "inner").drop(chunks["_pid"])


def export_order(timeline: DataFrame) -> DataFrame:
    """Every row's position in the export order: user, then newest first."""
    return positions(timeline.select("id", "username", "start_time"), export_sort()).select(
        "id", F.col("position").cast("bigint")
    )


def thin_step(thin_rate: float) -> int:
    """floor(1 / rate) for positive rates, else 1."""
    if thin_rate is None or thin_rate <= 0:
        return 1
    return max(int(1.0 / thin_rate), 1)


def thin_flag(position: Column, kind: Column, thin_rate: float) -> Column:
    """Path rows stay only at positions that are multiples of the step; others always stay."""
    step = thin_step(thin_rate)
    return (kind != "timelinePath") | kind.isNull() | (position % step == 0)


def thin_paths(timeline: DataFrame, thin_rate: float = 1.0) -> DataFrame:
    ordered = positions(timeline.select("id", "type", "username", "start_time"), export_sort())
    return ordered.select(
        "id", F.col("position").cast("bigint"), thin_flag(F.col("position"), F.col("type"), thin_rate).alias("kept")
    )


def newest_rows(rows: DataFrame, group: str, limit: int | None = None, offset: int = 0) -> DataFrame:
    """Rows of each group newest first with their 0-based ``position``, from ``offset`` on and at most ``limit``.

    Rows are counted by day first.  The counts tell at which position a day
    starts, so only the days that a page touches are ordered, each on its
    own: no task sees a whole group, however far the page lies back.
    """
    # Days are numbered backwards; rows without a start come first, in stretches of ids.
    day = F.floor(F.unix_seconds("start_time") / 86400)
    undated = F.floor(F.col("id") / 1_000_000) - 10**14
    rows = rows.withColumn("_day", F.coalesce(-day, undated))
    earlier = Window.partitionBy(group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy(group, "_day").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(F.col("_first") + F.col("_n") > offset)
    within = Window.partitionBy(group, "_day").orderBy(*newest_first())
    position = F.col("position")
    if limit is not None:
        days = days.where(F.col("_first") < offset + limit)
    days = days.select(F.col(group).alias("_group"), F.col("_day").alias("_wanted"), "_first")
    page = rows.join(days, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_day") == F.col("_wanted")))
    page = page.withColumn("position", F.col("_first") + F.row_number().over(within) - 1).where(position >= offset)
    if limit is not None:
        page = page.where(position < offset + limit)
    return page.drop("_day", "_group", "_wanted", "_first")


def sample_fraction_applies(rate: float) -> bool:
    return rate is not None and 0.1 <= rate < 1


def sample_records(timeline: DataFrame, rate: float = 1.0, seed: int = 0) -> DataFrame:
    """Keep each row independently with probability ``rate`` (only for 0.1 <= rate < 1).

    The decision hashes the row id with the seed, so it does not depend on
    partitioning or task retries, and the same seed gives the same rows.
    """
    if not sample_fraction_applies(rate):
        return timeline
    u = (F.xxhash64(F.lit(seed), F.col("id")).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double")) / F.lit(2.0**63)
    return timeline.where(u < F.lit(rate))


def _ranges_with_previous(rows: DataFrame, group: str, order: list[str], previous: str) -> DataFrame:
    """``with_previous`` with the number of each row's range in ``_range``."""
    spark = rows.sparkSession
    folder = f"{require_checkpoint_dir(spark)}/ranges-{uuid.uuid4().hex}"
    rows.repartitionByRange(_partitions(rows, None), group, *order).withColumn("_range", F.spark_partition_id()).write.parquet(folder)
    ranged = spark.read.parquet(folder)
    here = F.struct(*order)
    lasts = ranged.groupBy(group, "_range").agg(F.max(here).alias("_last"))
    carried = lasts.select(group, "_range", F.lag("_last").over(Window.partitionBy(group).orderBy("_range")).alias("_carried"))
    within = Window.partitionBy(group, "_range").orderBy(*order)
    return ranged.withColumn("_before", F.lag(here).over(within)).join(carried, [group, "_range"]).withColumn(
        previous, F.coalesce("_before", "_carried")).drop("_before", "_carried")


def with_previous(rows: DataFrame, group: str, order: list[str], previous: str = "previous") -> DataFrame:
    """Add ``previous``: the ``order`` columns of the row just before, within ``group``, as a struct.

    ``group`` and ``order`` together must be unique.  Rows are split into
    ranges of that order, so a big group is spread over many tasks; the first
    row of a range takes the last one of the group's range before it.
    """
    return _ranges_with_previous(rows, group, order, previous).drop("_range")


def with_stretch(rows: DataFrame, group: str, order: list[str], begins: Column, stretch: str = "stretch") -> DataFrame:
    """Cut each group's order where ``begins`` holds, and add the ``order`` columns of the stretch's first row.

    ``begins`` may use ``previous``, as ``with_previous`` gives it; a group's
    first row always begins a stretch.  Work is spread as there.
    """
    ranged = _ranges_with_previous(rows, group, order, "previous")
    first = F.when(F.col("previous").isNull() | begins, F.struct(*order))
    # Rows ascend, so the latest beginning is also the greatest.
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy(group, "_range").agg(F.max(first).alias("_latest")).select(
        group, "_range", F.max("_latest").over(earlier).alias("_carried"))
    so_far = Window.partitionBy(group, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return ranged.withColumn("_latest", F.max(first).over(so_far)).join(carried, [group, "_range"]).withColumn(
        stretch, F.coalesce("_latest", "_carried")).drop("_range", "_latest", "_carried", "previous")
