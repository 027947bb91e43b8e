"""Display names maintained continuously from the name-change log.

Each micro-batch logs its changes per batch id, then recomputes the
accounts it touched from all their logged changes (last accepted change by
changed_at, then change_id), so a late change never overrides a newer one.
Other accounts carry over from the previous state version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.operators import ordering
from trailmark.plans.social import latest_accepted_changes, names_per_account
from trailmark.plans.workspace import new_run_dir
from trailmark.sources.tables import table_path
from trailmark.streaming.common import latest_before, run_available, table_stream, versions

_COLUMNS = ["id", "user_id", "username", "created_at", "_inserted"]


def _with_flag(base: DataFrame) -> DataFrame:
    return base.select("id", "user_id", "username", "created_at", F.lit(False).alias("_inserted"))


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: DataFrame, work: str) -> None:
    log_dir, state_dir = f"{work}/log", f"{work}/state"
    batch.dropDuplicates().write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
    logged = spark.read.parquet(log_dir).where(F.col("batch") <= batch_id).drop("batch")
    touched = spark.read.parquet(f"{log_dir}/batch={batch_id}").select("user_id").distinct()
    prior = latest_before(spark, state_dir, batch_id)
    previous = spark.read.parquet(f"{state_dir}/v={prior}") if prior is not None else _with_flag(base)
    latest = latest_accepted_changes(logged.join(touched, "user_id", "left_semi"))

    base_rows = base.join(touched, "user_id", "left_semi")
    renamed = base_rows.join(latest, "user_id", "left").select(
        "id", "user_id", F.coalesce(F.col("new_name"), F.col("username")).alias("username"), "created_at",
        F.lit(False).alias("_inserted"),
    )
    missing = latest.join(base.select("user_id").distinct(), "user_id", "left_anti")
    earlier = previous.where("_inserted").select("user_id", F.col("id").alias("old_id"), F.col("created_at").alias("old_at"))
    known = missing.join(earlier, "user_id", "inner").select(
        F.col("old_id").alias("id"), "user_id", F.col("new_name").alias("username"), F.col("old_at").alias("created_at"),
        F.lit(True).alias("_inserted"),
    )
    new = missing.join(earlier, "user_id", "left_anti")
    top = previous.agg(F.max("id")).first()[0] or 0
    numbered = ordering.positions(new, [F.col("user_id").asc()])
    added = numbered.select(
        (F.col("position") + F.lit(top + 1)).cast("bigint").alias("id"), "user_id",
        F.col("new_name").alias("username"), F.col("changed_at").alias("created_at"), F.lit(True).alias("_inserted"),
    )
    state = previous.join(touched, "user_id", "left_anti").select(*_COLUMNS)
    state = state.unionByName(renamed).unionByName(known).unionByName(added)
    state.write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")


def run(spark: SparkSession, usernames_path: str, changes_path: str, work: str, max_files_per_trigger: int | None = None) -> None:
    """Process all available changes; call again after a restart to resume from the checkpoint."""
    configure(spark)
    base = spark.read.parquet(usernames_path)
    stream = table_stream(spark, changes_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, base, work))
    run_available(writer, f"{work}/checkpoint")


def current(spark: SparkSession, work: str, usernames_path: str) -> DataFrame:
    done = versions(spark, f"{work}/state")
    if not done:
        return _with_flag(spark.read.parquet(usernames_path))
    return spark.read.parquet(f"{work}/state/v={done[-1]}")


def stream_upsert_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous name job (twice, as after a restart) and return names per account."""
    work = new_run_dir(spark, "stream_upsert_usernames")
    usernames_path = table_path(tables_dir, "usernames")
    changes_path = table_path(tables_dir, "username_changes")
    run(spark, usernames_path, changes_path, work)
    run(spark, usernames_path, changes_path, work)
    return names_per_account(current(spark, work, usernames_path))
