import datetime as dt

from trailmark.operators import ordering, social
from trailmark.plans import movement
from trailmark.schema import TIMELINE_SCHEMA


def _at(day, hour, minute=0):
    """A time of May 2024 at UTC+9."""
    return dt.datetime(2024, 5, day, hour, minute, tzinfo=dt.timezone(dt.timedelta(hours=9)))


def _table(spark, folder, rows):
    spark.createDataFrame([{"id": i, **row} for i, row in enumerate(rows)], TIMELINE_SCHEMA).write.parquet(
        str(folder / "timeline_data.parquet"))
    return str(folder)


def test_days_divide_stays_at_midnight_and_count_overlaps_once(spark, tmp_path):
    trip = {"username": "a", "start_time": _at(2, 9), "end_time": _at(2, 10), "activity_type": "walking", "activity_distancemeters": 900.0}
    night = {"username": "a", "type": "visit", "start_time": _at(1, 22), "end_time": _at(2, 7), "visit_placeid": "home"}
    folder = _table(spark, tmp_path, [
        night, night,
        {**night, "start_time": _at(2, 6), "end_time": _at(2, 8), "visit_placeid": ""},
        {**night, "start_time": _at(2, 6, 30), "end_time": _at(2, 6, 40), "visit_placeid": "shop"},
        {**trip, "type": "activity_start"}, {**trip, "type": "activity_end"},
        {**night, "end_time": _at(1, 22)},
    ])
    days = {r["day"].day: tuple(r)[2:] for r in movement.daily_summary(spark, folder).collect()}
    assert days == {1: (7200.0, 0.0, 1, 0.0), 2: (28800.0, 3600.0, 2, 900.0)}


def test_moves_are_measured_from_the_fix_before(spark, tmp_path):
    point = {"username": "a", "type": "timelinePath", "point_time": _at(1, 1), "latitude": 35.0, "longitude": 139.0}
    folder = _table(spark, tmp_path, [
        point, point,
        {**point, "point_time": _at(1, 2), "latitude": 36.0},
        {**point, "point_time": _at(1, 2, 1), "latitude": 45.0},
        {**point, "point_time": _at(1, 2, 1), "latitude": 45.5},
        {**point, "username": "b", "point_time": _at(1, 2, 1), "latitude": -45.0},
    ])
    found = movement.impossible_moves(spark, folder).orderBy("latitude").collect()
    assert [(r["previous_latitude"], r["latitude"]) for r in found] == [(36.0, 45.0), (45.0, 45.5)]
    assert abs(found[0]["distance_meters"] - 9 * 111194.93) < 1


def test_previous_rows_cross_ranges(spark):
    rows = spark.range(1000).selectExpr("if(id < 900, 'big', concat('u', id % 7)) name", "id")
    before = {}
    for r in sorted(ordering.with_previous(rows, "name", ["id"]).collect(), key=lambda r: r["id"]):
        assert (r["previous"] and r["previous"]["id"]) == before.get(r["name"])
        before[r["name"]] = r["id"]


def test_suggestions_rank_shared_follows(spark):
    edges = [("a", "b"), ("a", "c"), ("b", "d"), ("c", "d"), ("c", "e"), ("b", "E"), ("b", "a"), ("b", "c"), ("c", "ghost"), ("a", "b")]
    follows = spark.createDataFrame(edges, "follower_username string, followed_username string")
    names = spark.createDataFrame([(n,) for n in ["a", "b", "c", "d", "e", "E", "d", None]], "username string")
    got = social.follow_suggestions(follows, names, k=2).where("username = 'a'").orderBy("rank").collect()
    assert [(r["suggested_username"], r["shared"], r["rank"]) for r in got] == [("d", 2, 1), ("E", 1, 2)]


def test_pages_hold_the_rows_at_their_positions(spark):
    rows = spark.range(3000).selectExpr(
        "if(id % 3 = 0, null, if(id % 10 = 1, 'small', 'big')) username", "id",
        "if(id % 7 = 0, null, timestamp_seconds(1700000000 + (id * 7919) % 1000000 - id % 5)) start_time").cache()
    groups = {}
    for r in rows.collect():
        groups.setdefault(r["username"], []).append(r)
    for limit, offset in ((10, 0), (25, 180), (5, 900), (None, 950), (None, 0)):
        expected = set()
        for name, members in groups.items():
            members.sort(key=lambda r: (r["start_time"] is not None, -(r["start_time"].timestamp() if r["start_time"] else 0), r["id"]))
            page = members[offset:] if limit is None else members[offset:offset + limit]
            expected |= {(name, offset + i, r["id"]) for i, r in enumerate(page)}
        got = [(r["username"], r["position"], r["id"]) for r in ordering.newest_rows(rows, "username", limit, offset).collect()]
        assert len(got) == len(expected) and set(got) == expected
