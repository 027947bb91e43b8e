"""Loading a folder tree of export files, and names that change; all inputs are made up for the test."""

import datetime as dt
import json

from tests.oracle import assert_same
from trailmark.plans import ingest, renames
from trailmark.sources import exports

SEGMENT = {"startTime": "2024-05-01T09:00:00Z", "endTime": "2024-05-01T10:00:00Z",
           "visit": {"probability": 0.5, "topCandidate": {"placeId": "p", "placeLocation": {"latLng": "35.5°, 139.5°"}}}}


def test_folder_tree(spark, tmp_path, monkeypatch):
    archive = tmp_path / "archive +1"
    document = json.dumps({"semanticSegments": [SEGMENT, SEGMENT]})
    files = {"a/b/ann/one.json": document, "ann/Two %20+ñ.JSON": document, "ann/notes.txt": document, "ann/cut.json": "{",
             "nobody/x.json": document, "top.json": document, "ann/big.json": document + " " * 2000, "ben/deep/ben/y.json": document}
    for name, text in files.items():
        (archive / name).parent.mkdir(parents=True, exist_ok=True)
        (archive / name).write_text(text)
    monkeypatch.setattr(exports, "MAX_UPLOAD_BYTES", 2000)
    usernames = spark.createDataFrame([(1, "ann", "Ann"), (2, "ben", "Ben")], "id bigint, user_id string, username string")
    target = str(tmp_path / "timeline")
    loaded = ingest.ingest_folder(spark, str(archive), usernames, target)
    expected = [(path, seq, name) for path, name in (
        ("a/b/ann/one.json", "Ann"), ("ann/Two %20+ñ.JSON", "Ann"), ("ben/deep/ben/y.json", "Ben")) for seq in (0, 1)]
    found = loaded.select("path", "seq", "username", "latitude").collect()
    first = min(row.seq for row in found)
    assert sorted((row.path, row.seq - first, row.username) for row in found) == sorted(expected)
    assert {row.latitude for row in found} == {35.5}
    again = ingest.ingest_folder(spark, str(archive), usernames, target)
    assert again.count() == 6
    assert sorted(row.id for row in spark.read.parquet(target).select("id").collect()) == list(range(1, 13))


def test_renames_equal_sql(spark, sf001):
    assert_same(renames.cascade_renames(spark, sf001), sf001, renames.CASCADE_RENAMES_SQL)


def test_swapped_and_shared_names(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    tables = {
        "usernames": ([(1, "u1", "a", at), (2, "u2", "b", at), (3, "u3", "c", at), (4, "u4", "shared", at), (5, "u5", "shared", at),
                       (6, "u6", "x", at), (7, None, "x", at), (8, "u7", "old1", at), (9, "u7", "old2", at)],
                      "id bigint, user_id string, username string, created_at timestamp"),
        # u1 and u2 swap names, u3 takes a new one, u4 leaves a shared one, u6 one that a row without account holds.
        "username_changes": ([(1, "u1", "b", at), (2, "u2", "a", at), (3, "u3", "d", at), (4, "u4", "e", at), (5, "u6", "f", at),
                              (6, "u7", "g", at), (7, "u7", "", at + dt.timedelta(1)), (8, "u8", "h", at)],
                             "change_id bigint, user_id string, username string, changed_at timestamp"),
        "timeline_data": ([(1, "a"), (2, "c"), (3, "c"), (4, "old1"), (5, None)], "id bigint, username string"),
        "follows": ([("c", "old1", at), ("c", "old2", at - dt.timedelta(1)), ("old1", "old2", at), ("a", "b", at)],
                    "follower_username string, followed_username string, created_at timestamp"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "in" / f"{name}.parquet"))
    out = tmp_path / "out"
    found = renames.cascade_renames(spark, str(tmp_path / "in"), str(out))
    assert sorted(map(tuple, found.collect())) == [("c", "d", 2, 2), ("old1", "g", 1, 2), ("old2", "g", 0, 2)]
    names = {row.id: row.username for row in spark.read.parquet(str(out / "timeline_data")).collect()}
    assert names == {1: "a", 2: "d", 3: "d", 4: "g", 5: None}
    assert sorted(map(tuple, spark.read.parquet(str(out / "follows")).collect())) == [
        ("a", "b", at), ("d", "g", at - dt.timedelta(1))]
