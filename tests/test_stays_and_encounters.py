import datetime as dt
import random

import pytest

from tests.oracle import assert_same
from trailmark.plans import encounters, stays
from trailmark.plans.movement import EARTH_RADIUS_METERS
from trailmark.schema import FOLLOWS_SCHEMA, TIMELINE_SCHEMA

START = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
METER = 360 / (2 * 3.141592653589793 * EARTH_RADIUS_METERS)  # in degrees of latitude


def _write(spark, folder, rows, follows=()):
    spark.createDataFrame([{"id": i, **row} for i, row in enumerate(rows)], TIMELINE_SCHEMA).write.parquet(
        str(folder / "timeline_data.parquet"))
    spark.createDataFrame([{"follower_username": a, "followed_username": b} for a, b in follows], FOLLOWS_SCHEMA).write.parquet(
        str(folder / "follows.parquet"))
    return str(folder)


def test_stays_and_encounters_match_sql(spark, sf001):
    assert_same(stays.detect_stays(spark, sf001), sf001, stays.DETECT_STAYS_SQL)
    assert_same(encounters.friend_encounters(spark, sf001), sf001, encounters.FRIEND_ENCOUNTERS_SQL)


def _stays_by_walking(points):
    """The definition, fix by fix, on (seconds, metres) along a meridian."""
    points, found, i = sorted(set(points)), [], 0
    while i < len(points):
        end = next((j for j in range(i, len(points)) if abs(points[j][1] - points[i][1]) > 500), len(points))
        if points[end - 1][0] - points[i][0] >= 600:
            found.append((points[i][0], points[end - 1][0], end - i))
            i = end
        else:
            i += 1
    return found


@pytest.mark.parametrize("batch", [1, 7, 10_000])
def test_stays_do_not_depend_on_batches(spark, tmp_path, batch):
    random.seed(batch)
    tracks, rows = {}, []
    for user, pace in (("still", 3), ("walker", 120), ("driver", 900)):
        at, now, track = 0, 0, []
        for _ in range(400):
            now += random.choice([0, 30, 60, 200])
            at += random.randint(-pace, pace) * random.choice([0, 1, 1, 3])
            track.append((now, at))
        tracks[user] = track
        rows += [{"username": user, "type": "timelinePath", "point_time": START + dt.timedelta(seconds=s),
                  "latitude": 35 + m * METER, "longitude": 139.0} for s, m in track + track[:50]]
    folder = _write(spark, tmp_path, rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        got = stays.detect_stays(spark, folder).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for user, track in tracks.items():
        own = sorted(((r["start_time"].astimezone(dt.timezone.utc) - START).total_seconds(),
                      (r["end_time"].astimezone(dt.timezone.utc) - START).total_seconds(), r["fixes"])
                     for r in got if r["username"] == user)
        assert own == _stays_by_walking(track)


def test_friends_meet_while_their_visits_last(spark, tmp_path):
    def visit(user, start, end, lat=35.0):
        return {"username": user, "type": "visit", "start_time": START + dt.timedelta(hours=start),
                "end_time": START + dt.timedelta(hours=end), "latitude": lat, "longitude": 139.0}

    folder = _write(spark, tmp_path, [
        visit("ann", 20, 30), visit("ann", 20, 30),
        visit("bob", 22, 25), visit("bob", 25, 28, 35.01),  # takes over at once: one period, across midnight
        visit("bob", 29, 40), visit("bob", 28, 29, 36.0),
        visit("cat", 20, 30), visit("dan", 30, 31), visit("dan", 23, 23),
    ], [("ann", "bob"), ("bob", "ann"), ("ann", "cat"), ("ann", "dan"), ("dan", "ann"), ("ann", "eve"), ("eve", "ann")])
    got = sorted((r["user_a"], r["user_b"], *((r[c].astimezone(dt.timezone.utc) - START).total_seconds() / 3600
                                               for c in ("start_time", "end_time")))
                 for r in encounters.friend_encounters(spark, folder).collect())
    assert got == [("ann", "bob", 22, 28), ("ann", "bob", 29, 30)]
