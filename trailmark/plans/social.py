"""Jobs over the follow graph, accounts and display names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.operators import ordering, social
from trailmark.plans.workspace import new_run_dir
from trailmark.schema import FOLLOWS_SCHEMA
from trailmark.sinks import tables as table_sink
from trailmark.sources.tables import read_follows, read_table


def following_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.following_list(read_follows(spark, tables_dir))


def mutual_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.mutual_follows(read_follows(spark, tables_dir))


def follow_suggestions(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return social.follow_suggestions(read_follows(spark, tables_dir), read_table(spark, tables_dir, "usernames"), k)


def follow_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "view_requests").select("request_id", "viewer", "target")
    return social.follow_status(requests, read_follows(spark, tables_dir))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return social.user_profiles(read_table(spark, tables_dir, "accounts"), read_table(spark, tables_dir, "usernames"))


def search_users(spark: SparkSession, tables_dir: str, q: str = "er") -> DataFrame:
    return social.search_users(read_table(spark, tables_dir, "usernames"), q)


# Follow-table maintenance ---------------------------------------------------

def _actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The action log with whole-row repeats (client retries) removed."""
    return read_table(spark, tables_dir, "follow_actions").dropDuplicates()


def _usable(actions: DataFrame) -> DataFrame:
    """Drop refused actions: no actor, or an actor following themself."""
    return actions.where(
        F.col("actor_username").isNotNull() & F.col("target_username").isNotNull()
        & (F.col("actor_username") != F.col("target_username"))
    )


def refused_actions(actions: DataFrame) -> DataFrame:
    """Actions refused before they reach the table, with the reason."""
    reason = (
        F.when(F.col("actor_username").isNull(), F.lit("no_actor"))
        .when(F.col("actor_username") == F.col("target_username"), F.lit("self_follow"))
    )
    return actions.withColumn("reason", reason).where(F.col("reason").isNotNull())


def add_follows_from(follows: DataFrame, actions: DataFrame) -> DataFrame:
    """Existing edges unchanged plus new (actor, target) edges at their earliest follow time."""
    requested = (
        _usable(actions).where(F.col("action") == "follow")
        .groupBy(F.col("actor_username").alias("follower_username"), F.col("target_username").alias("followed_username"))
        .agg(F.min("requested_at").alias("created_at"))
    )
    new_edges = requested.join(follows, ["follower_username", "followed_username"], "left_anti")
    return follows.select(*FOLLOWS_SCHEMA.fieldNames()).unionByName(new_edges)


def remove_follows_from(follows: DataFrame, actions: DataFrame) -> DataFrame:
    gone = actions.where((F.col("action") == "unfollow") & F.col("actor_username").isNotNull()).select(
        F.col("actor_username").alias("follower_username"), F.col("target_username").alias("followed_username")
    ).distinct()
    return follows.join(gone, ["follower_username", "followed_username"], "left_anti")


def replay_follow_actions(follows: DataFrame, actions: DataFrame) -> DataFrame:
    """Final edges after replaying the log per pair in (requested_at, action_id) order.

    Each pair reduces to three values (last action, time of its last
    unfollow, first follow after that), computed with aggregates so a pair
    with millions of actions never gathers them in one place.
    """
    acts = _usable(actions).select(
        F.col("actor_username").alias("follower_username"),
        F.col("target_username").alias("followed_username"),
        "action", "requested_at", "action_id",
    )
    key = ["follower_username", "followed_username"]
    order = F.struct("requested_at", "action_id")
    last = acts.groupBy(*key).agg(
        F.max_by("action", order).alias("last_action"),
        F.max(F.when(F.col("action") == "unfollow", order)).alias("last_unfollow"),
    )
    with_last = acts.join(last, key)
    after = with_last.where(
        (F.col("action") == "follow") & (F.col("last_unfollow").isNull() | (order > F.col("last_unfollow")))
    ).groupBy(*key).agg(F.min("requested_at").alias("follow_at"))
    summary = last.join(after, key, "left")
    existing = follows.select(*key, F.col("created_at").alias("old_created_at"), F.lit(True).alias("existed"))
    merged = existing.join(summary, key, "full")
    has_actions = F.col("last_action").isNotNull()
    exists = F.when(has_actions, F.col("last_action") == "follow").otherwise(F.lit(True))
    keep_old = F.coalesce(F.col("existed"), F.lit(False)) & F.col("last_unfollow").isNull()
    created = F.when(~has_actions, F.col("old_created_at")).when(keep_old, F.col("old_created_at")).otherwise(F.col("follow_at"))
    return merged.where(exists).select(*key, created.alias("created_at"))


def _write_follows(spark: SparkSession, edges: DataFrame, job: str) -> DataFrame:
    out = f"{new_run_dir(spark, job)}/follows"
    table_sink.write_new(edges, out)
    return spark.read.schema(FOLLOWS_SCHEMA).parquet(out)


def add_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the follow table after inserting requested edges; returns it."""
    edges = add_follows_from(read_follows(spark, tables_dir), _actions(spark, tables_dir))
    return _write_follows(spark, edges, "add_follows")


def remove_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    edges = remove_follows_from(read_follows(spark, tables_dir), _actions(spark, tables_dir))
    return _write_follows(spark, edges, "remove_follows")


def apply_follow_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the whole action log onto the follow table; refused actions are written beside it."""
    configure(spark)
    run = new_run_dir(spark, "apply_follow_actions")
    actions = _actions(spark, tables_dir)
    edges = replay_follow_actions(read_follows(spark, tables_dir), actions)
    table_sink.write_new(refused_actions(actions), f"{run}/refused_actions")
    table_sink.write_new(edges, f"{run}/follows")
    return spark.read.schema(FOLLOWS_SCHEMA).parquet(f"{run}/follows")


# Display names --------------------------------------------------------------

def latest_accepted_changes(changes: DataFrame) -> DataFrame:
    """Per account, the last accepted change by (changed_at, change_id)."""
    accepted = changes.dropDuplicates().where(F.col("username").isNotNull() & (F.col("username") != ""))
    return accepted.groupBy("user_id").agg(
        F.max_by("username", F.struct("changed_at", "change_id")).alias("new_name"),
        F.max(F.struct("changed_at", "change_id"))["changed_at"].alias("changed_at"),
    )


def apply_username_changes(usernames: DataFrame, latest: DataFrame) -> DataFrame:
    """Updated usernames table: renamed rows keep their id; accounts without rows get one."""
    renamed = usernames.join(latest, "user_id", "left").select(
        "id", "user_id", F.coalesce(F.col("new_name"), F.col("username")).alias("username"), F.col("created_at")
    )
    missing = latest.join(usernames.select("user_id").distinct(), "user_id", "left_anti")
    base = usernames.agg(F.max("id")).first()[0] or 0
    numbered = ordering.positions(missing, [F.col("user_id").asc()])
    inserted = numbered.select(
        (F.col("position") + F.lit(base + 1)).cast("bigint").alias("id"),
        "user_id", F.col("new_name").alias("username"), F.col("changed_at").alias("created_at"),
    )
    return renamed.unionByName(inserted.withColumn("_inserted", F.lit(True)), allowMissingColumns=True)


def names_per_account(table: DataFrame) -> DataFrame:
    # Collected as structs so that null names are kept; they sort first.
    return table.groupBy("user_id").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("username"))), lambda x: x["username"]).alias("names"),
        F.coalesce(F.max("_inserted"), F.lit(False)).alias("inserted"),
    )


def upsert_usernames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the display-name log; writes the new usernames table and the refused changes."""
    configure(spark)
    run = new_run_dir(spark, "upsert_usernames")
    changes = read_table(spark, tables_dir, "username_changes")
    usernames = read_table(spark, tables_dir, "usernames")
    table = apply_username_changes(usernames, latest_accepted_changes(changes))
    table_sink.write_new(table, f"{run}/usernames")
    refused = changes.dropDuplicates().where(F.col("username").isNull() | (F.col("username") == ""))
    table_sink.write_new(refused, f"{run}/refused_changes")
    return names_per_account(spark.read.parquet(f"{run}/usernames"))


# The same results in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

FOLLOWING_LIST_SQL = """
SELECT f.follower_username AS follower, f.followed_username AS followed, f.created_at,
       r.follower_username IS NOT NULL AS mutual
FROM follows f LEFT JOIN follows r
  ON r.follower_username = f.followed_username AND r.followed_username = f.follower_username
"""

MUTUAL_FOLLOWS_SQL = """
SELECT a.follower_username AS user_a, a.followed_username AS user_b,
       CASE WHEN a.created_at IS NULL OR b.created_at IS NULL THEN NULL
            ELSE greatest(a.created_at, b.created_at) END AS since
FROM follows a JOIN follows b
  ON b.follower_username = a.followed_username AND b.followed_username = a.follower_username
WHERE a.follower_username < a.followed_username
"""

FOLLOW_SUGGESTIONS_SQL = """
WITH edges AS (
  SELECT DISTINCT follower_username AS a, followed_username AS b FROM follows WHERE follower_username <> followed_username),
shared AS (
  SELECT x.a AS username, y.b AS suggested_username, count(*) AS shared FROM edges x JOIN edges y ON x.b = y.a
  WHERE x.a <> y.b AND y.b IN (SELECT username FROM usernames WHERE username IS NOT NULL)
    AND NOT EXISTS (SELECT 1 FROM edges e WHERE e.a = x.a AND e.b = y.b)
  GROUP BY ALL)
SELECT username, suggested_username, shared,
  row_number() OVER (PARTITION BY username ORDER BY shared DESC, suggested_username)::INT AS rank
FROM shared QUALIFY rank <= 10
"""

FOLLOW_STATUS_SQL = """
SELECT request_id, following, followed_by, following AND followed_by AS mutual,
  CASE WHEN following AND followed_by THEN 'mutual' WHEN following THEN 'following'
       WHEN followed_by THEN 'followed_by' ELSE 'none' END AS label
FROM (SELECT v.request_id,
        EXISTS (SELECT 1 FROM follows f WHERE f.follower_username = v.viewer AND f.followed_username = v.target) AS following,
        EXISTS (SELECT 1 FROM follows f WHERE f.follower_username = v.target AND f.followed_username = v.viewer) AS followed_by
      FROM view_requests v)
"""

_FIRST_NAME = """
(SELECT user_id, arg_min(username, id) AS username FROM usernames WHERE user_id IS NOT NULL GROUP BY user_id)
"""

USER_PROFILES_SQL = f"""
SELECT a.user_id, a.email, n.username FROM accounts a LEFT JOIN {_FIRST_NAME} n ON n.user_id = a.user_id
"""

_ACTIONS = "(SELECT DISTINCT * FROM follow_actions)"

ADD_FOLLOWS_SQL = f"""
SELECT follower_username, followed_username, created_at FROM follows
UNION ALL
SELECT actor_username, target_username, min(requested_at) FROM {_ACTIONS} a
WHERE action = 'follow' AND actor_username IS NOT NULL AND target_username IS NOT NULL
  AND actor_username <> target_username
  AND NOT EXISTS (SELECT 1 FROM follows f WHERE f.follower_username = a.actor_username
                  AND f.followed_username = a.target_username)
GROUP BY actor_username, target_username
"""

REMOVE_FOLLOWS_SQL = """
SELECT follower_username, followed_username, created_at FROM follows f
WHERE NOT EXISTS (SELECT 1 FROM follow_actions a WHERE a.action = 'unfollow' AND a.actor_username IS NOT NULL
                  AND a.actor_username = f.follower_username AND a.target_username = f.followed_username)
"""

APPLY_FOLLOW_ACTIONS_SQL = f"""
WITH acts AS (
  SELECT actor_username AS follower_username, target_username AS followed_username, action, requested_at, action_id
  FROM {_ACTIONS} WHERE actor_username IS NOT NULL AND target_username IS NOT NULL AND actor_username <> target_username),
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY follower_username, followed_username
                               ORDER BY requested_at DESC, action_id DESC) AS rn_desc
  FROM acts),
summary AS (
  SELECT follower_username, followed_username,
    max(CASE WHEN rn_desc = 1 THEN action END) AS last_action,
    max(CASE WHEN action = 'unfollow' THEN 1 ELSE 0 END) AS any_unfollow
  FROM ordered GROUP BY 1, 2),
last_unfollow AS (
  SELECT follower_username, followed_username, max((requested_at, action_id)) AS lu
  FROM acts WHERE action = 'unfollow' GROUP BY 1, 2),
first_follow AS (
  SELECT a.follower_username, a.followed_username, min(a.requested_at) AS follow_at
  FROM acts a LEFT JOIN last_unfollow u USING (follower_username, followed_username)
  WHERE a.action = 'follow' AND (u.lu IS NULL OR (a.requested_at, a.action_id) > u.lu)
  GROUP BY 1, 2)
SELECT coalesce(f.follower_username, s.follower_username) AS follower_username,
       coalesce(f.followed_username, s.followed_username) AS followed_username,
       CASE WHEN s.last_action IS NULL THEN f.created_at
            WHEN f.follower_username IS NOT NULL AND s.any_unfollow = 0 THEN f.created_at
            ELSE ff.follow_at END AS created_at
FROM follows f FULL JOIN summary s USING (follower_username, followed_username)
LEFT JOIN first_follow ff ON ff.follower_username = coalesce(f.follower_username, s.follower_username)
  AND ff.followed_username = coalesce(f.followed_username, s.followed_username)
WHERE s.last_action IS NULL OR s.last_action = 'follow'
"""

UPSERT_USERNAMES_SQL = """
WITH accepted AS (SELECT DISTINCT * FROM username_changes WHERE username IS NOT NULL AND username <> ''),
latest AS (SELECT user_id, arg_max(username, (changed_at, change_id)) AS new_name FROM accepted GROUP BY user_id),
renamed AS (SELECT u.user_id, coalesce(l.new_name, u.username) AS username, false AS inserted
            FROM usernames u LEFT JOIN latest l ON l.user_id = u.user_id),
added AS (SELECT l.user_id, l.new_name AS username, true AS inserted FROM latest l
          WHERE NOT EXISTS (SELECT 1 FROM usernames u WHERE u.user_id = l.user_id)),
allrows AS (SELECT * FROM renamed UNION ALL SELECT * FROM added)
SELECT user_id, list_sort(list(username), 'ASC', 'NULLS FIRST') AS names, bool_or(inserted) AS inserted FROM allrows GROUP BY user_id
"""
