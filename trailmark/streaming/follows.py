"""Follow table maintained continuously from the follow/unfollow log.

Each micro-batch appends its actions (repeats of an action id dropped) to an
action log kept per batch id, then recomputes only the (follower, followed)
pairs the batch touched: their final edge comes from replaying all logged
actions of those pairs over the base follow table, in (requested_at,
action_id) order, so late rows take their place.  Untouched pairs carry over
from the previous state version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.plans.social import replay_follow_actions
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import FOLLOWS_SCHEMA
from trailmark.sources.tables import table_path
from trailmark.streaming.common import latest_before, run_available, table_stream, versions

_KEY = ["follower_username", "followed_username"]


def _pairs(actions: DataFrame) -> DataFrame:
    return actions.where(F.col("actor_username").isNotNull()).select(
        F.col("actor_username").alias("follower_username"), F.col("target_username").alias("followed_username")
    ).distinct()


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, base: DataFrame, work: str) -> None:
    log_dir, state_dir = f"{work}/log", f"{work}/state"
    batch.dropDuplicates(["action_id"]).write.mode("overwrite").parquet(f"{log_dir}/batch={batch_id}")
    logged = spark.read.parquet(log_dir).where(F.col("batch") <= batch_id).drop("batch").dropDuplicates(["action_id"])
    touched = _pairs(spark.read.parquet(f"{log_dir}/batch={batch_id}"))
    prior = latest_before(spark, state_dir, batch_id)
    previous = spark.read.schema(FOLLOWS_SCHEMA).parquet(f"{state_dir}/v={prior}") if prior is not None else base
    pair_actions = logged.join(
        touched.withColumnRenamed("follower_username", "actor_username").withColumnRenamed("followed_username", "target_username"),
        ["actor_username", "target_username"], "left_semi",
    )
    replayed = replay_follow_actions(base.join(touched, _KEY, "left_semi"), pair_actions)
    kept = previous.join(touched, _KEY, "left_anti")
    kept.unionByName(replayed).write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")


def run(spark: SparkSession, follows_path: str, actions_path: str, work: str, max_files_per_trigger: int | None = None) -> None:
    """Process all available actions; call again after a restart to resume from the checkpoint."""
    configure(spark)
    base = spark.read.schema(FOLLOWS_SCHEMA).parquet(follows_path)
    stream = table_stream(spark, actions_path, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(lambda df, bid: apply_batch(spark, df, bid, base, work))
    run_available(writer, f"{work}/checkpoint")


def current(spark: SparkSession, work: str, follows_path: str) -> DataFrame:
    done = versions(spark, f"{work}/state")
    if not done:
        return spark.read.schema(FOLLOWS_SCHEMA).parquet(follows_path)
    return spark.read.schema(FOLLOWS_SCHEMA).parquet(f"{work}/state/v={done[-1]}")


def stream_follow_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the continuous follow job over the action log (twice, as after a restart) and return the table."""
    work = new_run_dir(spark, "stream_follow_actions")
    follows_path = table_path(tables_dir, "follows")
    actions_path = table_path(tables_dir, "follow_actions")
    run(spark, follows_path, actions_path, work)
    run(spark, follows_path, actions_path, work)
    return current(spark, work, follows_path)
