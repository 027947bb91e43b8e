"""Follow-graph operators and account lookups.

The follow table is an edge list; every question here is a one-hop equi-join
of edges with themselves or with requests, left to Catalyst and AQE (which
splits a skewed popular target across tasks).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def following_list(follows: DataFrame) -> DataFrame:
    """Each edge with a ``mutual`` flag when the reverse edge exists."""
    edges = follows.select(
        F.col("follower_username").alias("follower"),
        F.col("followed_username").alias("followed"),
        "created_at",
    )
    reverse = follows.select(
        F.col("followed_username").alias("follower"), F.col("follower_username").alias("followed")
    ).withColumn("mutual", F.lit(True))
    return edges.join(reverse, ["follower", "followed"], "left").select(
        "follower", "followed", "created_at", F.coalesce(F.col("mutual"), F.lit(False)).alias("mutual")
    )


def mutual_follows(follows: DataFrame) -> DataFrame:
    """Unordered pairs following each other; ``since`` is the later edge time."""
    a = follows.where(F.col("follower_username") < F.col("followed_username")).select(
        F.col("follower_username").alias("user_a"), F.col("followed_username").alias("user_b"), F.col("created_at").alias("t1")
    )
    b = follows.where(F.col("follower_username") > F.col("followed_username")).select(
        F.col("followed_username").alias("user_a"), F.col("follower_username").alias("user_b"), F.col("created_at").alias("t2")
    )
    pairs = a.join(b, ["user_a", "user_b"], "inner")
    since = F.when(F.col("t1").isNotNull() & F.col("t2").isNotNull(), F.greatest("t1", "t2"))
    return pairs.select("user_a", "user_b", since.alias("since"))


def effective_target(viewer: str = "viewer", target: str = "target", empty_is_self: bool = False):
    """The request's target, or the viewer when the target is null (or empty)."""
    t = F.col(target)
    missing = t.isNull() | (t == "") if empty_is_self else t.isNull()
    return F.when(missing, F.col(viewer)).otherwise(t)


def authorize(requests: DataFrame, follows: DataFrame, empty_is_self: bool = False) -> DataFrame:
    """Add ``eff_target`` and ``allowed`` to view requests.

    Allowed: a named viewer looking at themself (a null target means self),
    or at a user they follow and who follows them back.  One-way follows are
    not enough.  With ``empty_is_self`` an empty target also reads the
    viewer's statistics, without granting anything by itself.
    """
    req = requests.withColumn("_t", F.coalesce(F.col("target"), F.col("viewer"))).withColumn(
        "eff_target", effective_target(empty_is_self=empty_is_self)
    )
    forward = follows.select(
        F.col("follower_username").alias("viewer"), F.col("followed_username").alias("_t")
    ).withColumn("_fwd", F.lit(True))
    backward = follows.select(
        F.col("followed_username").alias("viewer"), F.col("follower_username").alias("_t")
    ).withColumn("_bwd", F.lit(True))
    joined = req.join(forward, ["viewer", "_t"], "left").join(backward, ["viewer", "_t"], "left")
    allowed = F.col("viewer").isNotNull() & (
        (F.col("_t") == F.col("viewer")) | (F.col("_fwd").isNotNull() & F.col("_bwd").isNotNull())
    )
    return joined.withColumn("allowed", F.coalesce(allowed, F.lit(False))).drop("_fwd", "_bwd", "_t")


def follow_status(requests: DataFrame, follows: DataFrame) -> DataFrame:
    """Per request: following, followed_by, mutual and the label shown."""
    forward = follows.select(
        F.col("follower_username").alias("viewer"), F.col("followed_username").alias("target")
    ).withColumn("_fwd", F.lit(True))
    backward = follows.select(
        F.col("followed_username").alias("viewer"), F.col("follower_username").alias("target")
    ).withColumn("_bwd", F.lit(True))
    joined = requests.join(forward, ["viewer", "target"], "left").join(backward, ["viewer", "target"], "left")
    following = F.col("_fwd").isNotNull()
    followed_by = F.col("_bwd").isNotNull()
    out = joined.select(
        "request_id", following.alias("following"), followed_by.alias("followed_by"), (following & followed_by).alias("mutual")
    )
    label = (
        F.when(F.col("mutual"), F.lit("mutual"))
        .when(F.col("following"), F.lit("following"))
        .when(F.col("followed_by"), F.lit("followed_by"))
        .otherwise(F.lit("none"))
    )
    return out.withColumn("label", label)


def first_username(usernames: DataFrame) -> DataFrame:
    """One name per account: the username of the row with the smallest id."""
    return (
        usernames.where(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min_by("username", "id").alias("username"))
    )


def user_profiles(accounts: DataFrame, usernames: DataFrame) -> DataFrame:
    return accounts.join(first_username(usernames), "user_id", "left").select("user_id", "email", "username")


def resolve_owner(manifest: DataFrame, usernames: DataFrame) -> DataFrame:
    """Attach the owner's username to upload attempts; refused when none (or empty)."""
    names = first_username(usernames).withColumn("username", F.nullif(F.col("username"), F.lit("")))
    out = manifest.join(names, "user_id", "left")
    return out.withColumn("refused", F.col("username").isNull())


def search_users(usernames: DataFrame, q: str | None, limit: int = 10) -> DataFrame:
    """Up to ``limit`` usernames containing ``q`` ignoring case; ``%`` and ``_`` are wildcards."""
    if q is None or len(q) < 2:
        return usernames.select("username").limit(0)
    return usernames.where(F.col("username").ilike("%" + q.replace("\\", "\\\\") + "%")).select("username").limit(limit)


def follow_suggestions(follows: DataFrame, usernames: DataFrame, k: int = 10) -> DataFrame:
    """Per user, the ``k`` people whom most of those they follow are following, and they aren't yet.

    Only people with a display name are suggested, ties go to the smaller
    name.  Paths over a popular account are joined in parts where Spark finds
    it skewed, and are counted before they are shuffled.
    """
    edges = follows.select(F.col("follower_username").alias("username"), F.col("followed_username").alias("via")).where(
        F.col("username") != F.col("via")).distinct()
    named = usernames.select(F.col("username").alias("suggested_username")).distinct()
    onward = edges.select(F.col("username").alias("via"), F.col("via").alias("suggested_username")).join(
        named, "suggested_username", "left_semi")
    followed = edges.withColumnRenamed("via", "suggested_username")
    shared = (
        edges.join(onward, "via")
        .where(F.col("username") != F.col("suggested_username"))
        .groupBy("username", "suggested_username")
        .agg(F.count(F.lit(1)).alias("shared"))
        .join(followed, ["username", "suggested_username"], "left_anti")
    )
    best = Window.partitionBy("username").orderBy(F.col("shared").desc(), F.col("suggested_username").asc())
    return shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
