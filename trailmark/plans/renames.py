"""Carries changed display names through to the tables that refer to people by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.plans.social import apply_username_changes, latest_accepted_changes
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import FOLLOWS_SCHEMA, TIMELINE_SCHEMA
from trailmark.sinks import tables as table_sink
from trailmark.sources.tables import read_follows, read_table, read_timeline


def _holders(usernames: DataFrame, name: str) -> DataFrame:
    """Per name, the first and last account that holds it, and whether a row without an account does."""
    return usernames.where("username is not null").groupBy(F.col("username").alias(name)).agg(
        F.min("user_id").alias("first"), F.max("user_id").alias("last"), F.bool_or(F.isnull("user_id")).alias("orphan"))


def _taken(user_id: str = "user_id"):
    """Whether anyone but the account holds the name (false for a name that nobody holds)."""
    other = F.col("orphan") | (F.col("first") != F.col(user_id)) | (F.col("last") != F.col(user_id))
    return F.coalesce(other, F.coalesce("orphan", F.lit(False)))


def safe_renames(usernames: DataFrame, changes: DataFrame) -> DataFrame:
    """``(old_name, new_name)`` of all names that can be replaced without mixing two people's rows.

    An account's old names are those it has in ``usernames``; its new name is
    that of its last accepted change.  A rename is left out while anyone else
    holds the old name, or holds the new name before or after the changes.
    """
    latest = latest_accepted_changes(changes)
    after = apply_username_changes(usernames, latest)
    held = usernames.select("user_id", "username").union(after.select("user_id", "username"))
    renames = (usernames.join(latest, "user_id").where("username <> '' and username <> new_name")
               .select("user_id", F.col("username").alias("old_name"), "new_name").distinct())
    for names, column in ((usernames, "old_name"), (held, "new_name")):
        renames = renames.join(_holders(names, column), column, "left").where(~_taken()).drop("first", "last", "orphan")
    return renames.select("old_name", "new_name")


def _renamed(rows: DataFrame, renames: DataFrame, column: str) -> DataFrame:
    """``rows`` with old names in ``column`` replaced; ``old_<column>`` holds a replaced name."""
    names = renames.select(F.col("old_name").alias(f"old_{column}"), F.col("new_name").alias("_new"))
    return (rows.join(names, F.col(column) == F.col(f"old_{column}"), "left")
            .withColumn(column, F.coalesce("_new", column)).drop("_new"))


def cascade_renames(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the timeline and follow tables with the new names; returns what each rename touched.

    Edges that become equal keep their earliest time, and edges from a name to
    itself go.  The new tables are written under ``out_dir`` (default: a run folder).
    """
    configure(spark)
    out = out_dir or new_run_dir(spark, "cascade_renames")
    table_sink.write_new(
        safe_renames(read_table(spark, tables_dir, "usernames"), read_table(spark, tables_dir, "username_changes")),
        f"{out}/renames")
    renames = spark.read.parquet(f"{out}/renames")
    timeline, follows = read_timeline(spark, tables_dir), read_follows(spark, tables_dir)
    table_sink.write_new(_renamed(timeline, renames, "username").select(*TIMELINE_SCHEMA.fieldNames()), f"{out}/timeline_data")
    ends = ["follower_username", "followed_username"]
    edges = _renamed(_renamed(follows, renames, ends[0]), renames, ends[1])
    table_sink.write_new(
        edges.where(~F.col(ends[0]).eqNullSafe(F.col(ends[1]))).groupBy(*ends).agg(F.min("created_at").alias("created_at"))
        .select(*FOLLOWS_SCHEMA.fieldNames()), f"{out}/follows")

    rows = timeline.groupBy(F.col("username").alias("old_name")).agg(F.count("*").alias("timeline_rows"))
    touched = (follows.select(F.explode(F.array_distinct(F.array(*ends))).alias("old_name"))
               .groupBy("old_name").agg(F.count("*").alias("follow_edges")))
    zero = F.lit(0).cast("long")
    return renames.join(rows, "old_name", "left").join(touched, "old_name", "left").select(
        "old_name", "new_name", F.coalesce("timeline_rows", zero).alias("timeline_rows"),
        F.coalesce("follow_edges", zero).alias("follow_edges"))


# The same result in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

CASCADE_RENAMES_SQL = """
WITH latest AS (
  SELECT user_id, arg_max(username, (changed_at, change_id)) AS new_name FROM username_changes
  WHERE username <> '' GROUP BY user_id),
after_changes AS (
  SELECT u.user_id, coalesce(l.new_name, u.username) AS username FROM usernames u LEFT JOIN latest l USING (user_id)
  UNION ALL SELECT user_id, new_name FROM latest),
held AS (SELECT user_id, username FROM usernames UNION ALL SELECT user_id, username FROM after_changes)
SELECT r.old_name, r.new_name,
  (SELECT count(*) FROM timeline_data t WHERE t.username = r.old_name) AS timeline_rows,
  (SELECT count(*) FROM follows f WHERE r.old_name IN (f.follower_username, f.followed_username)) AS follow_edges
FROM (SELECT DISTINCT u.user_id, u.username AS old_name, l.new_name FROM usernames u JOIN latest l USING (user_id)
      WHERE u.username <> '' AND u.username <> l.new_name) r
WHERE NOT EXISTS (SELECT 1 FROM usernames o WHERE o.user_id IS DISTINCT FROM r.user_id AND o.username = r.old_name)
  AND NOT EXISTS (SELECT 1 FROM held o WHERE o.user_id IS DISTINCT FROM r.user_id AND o.username = r.new_name)
"""
