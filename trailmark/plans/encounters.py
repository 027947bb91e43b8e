"""When friends, users who follow each other, were in the same area at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmark import configure
from trailmark.operators import social
from trailmark.operators.filters import is_mappable
from trailmark.plans.movement import great_circle_meters
from trailmark.sources.tables import read_follows, read_timeline

_DAY = 86_400_000_000


def _merged(periods: DataFrame, *keys: str) -> DataFrame:
    """Periods (since, until) of each key that overlap or touch, as one."""
    before = Window.partitionBy(*keys).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, -1)
    so_far = Window.partitionBy(*keys).orderBy("since", "until").rowsBetween(Window.unboundedPreceding, 0)
    apart = F.coalesce(F.col("since") > F.max("until").over(before), F.lit(True))
    numbered = periods.withColumn("apart", apart.cast("long")).withColumn("period", F.sum("apart").over(so_far))
    return numbered.groupBy(*keys, "period").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("period")


def friend_encounters(spark: SparkSession, tables_dir: str, radius_meters: float = 5000.0) -> DataFrame:
    """Per pair of friends, the unbroken periods in which their visits lie at most ``radius_meters`` apart.

    Visits are cut into days.  Of each pair, the user with fewer visits looks
    for the other one's visits of the same day, so a popular user's history is
    never repeated for every friend.
    """
    configure(spark)
    visits = read_timeline(spark, tables_dir).where(
        (F.col("type") == "visit") & is_mappable() & F.col("username").isNotNull() & (F.col("end_time") > F.col("start_time"))
    ).select("username", F.unix_micros("start_time").alias("start"), F.unix_micros("end_time").alias("end"),
             "latitude", "longitude").distinct()
    # Day numbers since 1970, rounded down before it too.
    first, last = (F.expr(f"({t} - pmod({t}, {_DAY}L)) div {_DAY}L") for t in ("start", "(end - 1)"))
    days = visits.withColumn("day", F.explode(F.sequence(first, last))).select(
        "username", "day", F.greatest("start", F.col("day") * _DAY).alias("since"),
        F.least("end", (F.col("day") + 1) * _DAY).alias("until"), "latitude", "longitude")

    sizes = days.groupBy("username").agg(F.count(F.lit(1)).alias("n"))
    pairs = social.mutual_follows(read_follows(spark, tables_dir)).select("user_a", "user_b").distinct()
    for user in ("user_a", "user_b"):
        pairs = pairs.join(sizes.select(F.col("username").alias(user), F.col("n").alias(f"n_{user}")), user)
    fewer = F.col("n_user_a") <= F.col("n_user_b")
    pairs = pairs.select("user_a", "user_b", F.when(fewer, F.col("user_a")).otherwise(F.col("user_b")).alias("username"),
                         F.when(fewer, F.col("user_b")).otherwise(F.col("user_a")).alias("friend"))

    theirs = days.select(F.col("username").alias("friend"), "day", *(F.col(c).alias(f"friend_{c}") for c in
                                                                     ("since", "until", "latitude", "longitude")))
    distance = great_circle_meters(*(F.col(c) for c in ("latitude", "longitude", "friend_latitude", "friend_longitude")))
    together = pairs.join(days, "username").join(theirs, ["friend", "day"]).where(
        (F.col("since") < F.col("friend_until")) & (F.col("friend_since") < F.col("until")) & (distance <= radius_meters)
    ).select("user_a", "user_b", "day", F.greatest("since", "friend_since").alias("since"),
             F.least("until", "friend_until").alias("until"))
    periods = _merged(_merged(together, "user_a", "user_b", "day"), "user_a", "user_b")
    return periods.select("user_a", "user_b", F.timestamp_micros("since").alias("start_time"),
                          F.timestamp_micros("until").alias("end_time"))


# The same result in SQL (DuckDB dialect, tables registered as views by name), used by the tests --------

FRIEND_ENCOUNTERS_SQL = """
WITH visits AS (
  SELECT DISTINCT username, start_time AS s, end_time AS e, latitude, longitude FROM timeline_data
  WHERE type = 'visit' AND end_time > start_time
    AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
pairs AS (
  SELECT DISTINCT f.follower_username AS user_a, f.followed_username AS user_b FROM follows f JOIN follows g
    ON g.follower_username = f.followed_username AND g.followed_username = f.follower_username
  WHERE f.follower_username < f.followed_username),
together AS (
  SELECT user_a, user_b, greatest(a.s, b.s) AS s, least(a.e, b.e) AS e
  FROM pairs JOIN visits a ON a.username = user_a JOIN visits b ON b.username = user_b AND a.s < b.e AND b.s < a.e
  WHERE 2 * 6371000 * asin(least(1, sqrt(pow(sin(radians(b.latitude - a.latitude) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 5000),
marked AS (
  SELECT *, max(e) OVER (PARTITION BY user_a, user_b ORDER BY s, e ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM together),
periods AS (
  SELECT *, sum(CASE WHEN reach >= s THEN 0 ELSE 1 END) OVER (PARTITION BY user_a, user_b ORDER BY s, e ROWS UNBOUNDED PRECEDING) AS p
  FROM marked)
SELECT user_a, user_b, min(s) AS start_time, max(e) AS end_time FROM periods GROUP BY user_a, user_b, p
"""
