import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from tests import brute_parse as B
from trailmark.plans import ingest

FIELDS = ["type", "start_time", "end_time", "point_time", "latitude", "longitude", "visit_probability",
          "visit_placeid", "visit_semantictype", "activity_distancemeters", "activity_type", "activity_probability"]
NUMERIC = {"latitude", "longitude", "visit_probability", "activity_distancemeters", "activity_probability"}


def _docs(folder):
    return duckdb.sql(f"SELECT path, doc FROM read_parquet('{folder}/export_files.parquet')").fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_parse_timeline_matches_direct_reading(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = {}
    for path, doc in _docs(folder):
        for seq, row in enumerate(B.candidates(doc)):
            expected[(path, seq)] = row
    got = {}
    for r in ingest.parse_timeline(spark, folder).collect():
        got[(r["path"], r["seq"])] = r.asDict()
    assert set(got) == set(expected)
    for key, row in expected.items():
        mine = got[key]
        for f in FIELDS:
            a, b = mine[f], row[f]
            if f in NUMERIC:
                assert B.same_number(a, b), (key, f, a, b)
            else:
                assert a == b, (key, f, a, b)


def _frame(spark, docs):
    return spark.createDataFrame(docs, "path string, doc string")


# Made-up documents for the test, mirroring the two export dialects.
ANDROID = """{"semanticSegments": [
  {"startTime": "2024-01-01T09:00:00.000+09:00", "endTime": "2024-01-01T10:00:00.000+09:00",
   "timelinePath": [
     {"point": "35.5°, 139.5°", "time": "2024-01-01T09:10:00.000+09:00"},
     {"point": "35.5°,139.5°", "time": "junk"},
     {"point": "95.0°, 139.5°", "time": "2024-01-01T09:30:00.000+09:00"}]},
  {"startTime": "2024-01-01T10:00:00", "endTime": "2024-01-01T02:00:00Z",
   "visit": {"probability": 0.9, "topCandidate":
     {"placeId": "p1", "semanticType": "HOME", "placeLocation": {"latLng": "35.6°, 139.6°"}}}},
  {"startTime": "2024-01-01T02:00:00Z", "endTime": "2024-01-01T03:00:00Z",
   "activity": {"start": {"latLng": "0.0°, 139.6°"}, "end": {"latLng": "35.7°, 139.7°"},
     "distanceMeters": 1200, "topCandidate": {"type": "WALKING", "probability": 0.0}}}]}"""

IPHONE = """[{"startTime": "2024-01-02T09:00:00.000+09:00", "endTime": "2024-01-02T10:00:00.000+09:00",
  "visit": {"probability": "0.75", "topCandidate":
    {"placeID": "p2", "semanticType": "Work", "placeLocation": "geo:35.1,139.1"}}},
 {"startTime": "2024-01-02T01:00:00Z", "endTime": "2024-01-02T02:00:00Z",
  "activity": {"start": "geo:0.0,139.1", "end": "geo:35.2,139.2,40", "distanceMeters": "850.5",
    "topCandidate": {"type": "cycling", "probability": "0.5"}}},
 {"startTime": "2024-01-02T02:00:00Z", "endTime": "2024-01-02T03:00:00Z",
  "timelinePath": [{"point": "geo:35.3,139.3"}]},
 {"startTime": "2024-01-02T03:00:00Z", "endTime": "2024-01-02T04:00:00Z",
  "activity": {"start": "geo:35.2,139.2", "end": "geo:35.4,139.4", "distanceMeters": "-1",
    "topCandidate": {"type": "walking", "probability": "1.5"}}}]"""

ODD = {
    "empty_array.json": "[]",
    "empty_object.json": "{}",
    "no_start.json": '[{"endTime": "x"}]',
    "mixed.json": '[{"startTime": "x"}, 1]',
    "no_segments.json": '{"semanticSegments": []}',
    "segments_object.json": '{"semanticSegments": {}}',
    "null_visit.json": '{"semanticSegments": [{"visit": null}]}',
    "truncated.json": '{"semanticSegments": [',
    "nan.json": '{"semanticSegments": [{"activity": {"distanceMeters": NaN, "end": {"latLng": "1°, 2°"}}}]}',
    "trailing.json": '{"a": 1} x',
    "dup.json": '{"semanticSegments": [], "semanticSegments": {}}',
}


def test_golden_documents(spark, tmp_path):
    from trailmark.operators.flatten import candidate_rows
    from trailmark.operators.quality import validate_records, validation_summary
    from trailmark.plans.ingest import parsed_documents

    docs = _frame(spark, [("a.json", ANDROID), ("i.json", IPHONE)] + list(ODD.items()))
    parsed = parsed_documents(docs)
    rows = validate_records(candidate_rows(parsed))
    got = {(r["path"], r["seq"]): r for r in rows.collect()}
    # Android: six candidates, the 95-degree path point rejected.
    android = [got[("a.json", i)] for i in range(6)]
    assert [r["type"] for r in android] == ["timelinePath"] * 3 + ["visit", "activity_start", "activity_end"]
    assert android[0]["point_time"] == dt.datetime(2024, 1, 1, 0, 10)
    assert android[1]["latitude"] is None and android[1]["point_time"] is None
    assert android[2]["issues"] == ["latitude_out_of_range"]
    assert android[3]["start_time"] == dt.datetime(2024, 1, 1, 1, 0)
    assert (android[3]["visit_placeid"], android[3]["visit_semantictype"], android[3]["visit_probability"]) == ("p1", "HOME", 0.9)
    assert android[4]["latitude"] == 0.0 and android[5]["activity_distancemeters"] == 1200.0
    assert sum(r["accepted"] for r in android) == 5
    # iPhone: zero-latitude start dropped, path ignored, last segment raises four warnings.
    iphone = [got[("i.json", i)] for i in range(4)]
    assert [r["type"] for r in iphone] == ["visit", "activity_end", "activity_start", "activity_end"]
    assert (iphone[1]["latitude"], iphone[1]["longitude"]) == (35.2, 139.2)
    assert iphone[2]["issues"] == ["activity_probability_out_of_range", "negative_distance"]
    assert got[("nan.json", 0)]["activity_distancemeters"] != got[("nan.json", 0)]["activity_distancemeters"]
    summary = {r["path"]: r for r in validation_summary(parsed, rows).collect()}
    assert summary["i.json"]["warnings"] == 4 and summary["i.json"]["is_valid"]
    assert summary["null_visit.json"]["errors"] == 1
    assert summary["no_segments.json"]["warnings"] == 1
    assert summary["segments_object.json"]["errors"] == 1
    assert "truncated.json" not in summary and "trailing.json" not in summary
    fmt = {r["path"]: r["format"] for r in parsed.select("path", "format").collect()}
    assert fmt["empty_array.json"] == fmt["empty_object.json"] == fmt["no_start.json"] == fmt["mixed.json"] == "none"
    assert fmt["truncated.json"] == fmt["trailing.json"] == "malformed"
    assert fmt["dup.json"] == "android" and summary["dup.json"]["errors"] == 1


def test_scalar_functions(spark):
    from trailmark.functions.coords import parse_degrees, parse_geo_uri
    from trailmark.functions.numbers import float_text, round6, to_number
    from trailmark.functions.text import hash_name
    from trailmark.functions.times import to_utc

    def one(col, value, dtype="string"):
        return spark.createDataFrame([(value,)], f"x {dtype}").select(col(F.col("x")).alias("y")).first()["y"]

    assert one(to_utc, "2024-01-01") == dt.datetime(2023, 12, 31, 15, 0)
    for bad in ["2024", "09:00:00", "2024-02-30T00:00:00", "", "20240101T090000"]:
        assert one(to_utc, bad) is None
    assert [one(to_number, v) for v in [" 1 ", "1e3", "1_000", "1d", ""]] == [1.0, 1000.0, 1000.0, None, None]
    assert tuple(one(parse_geo_uri, "35,139")) == (35.0, 139.0)
    assert tuple(one(parse_geo_uri, "geo:35,139;u=5")) == (None, None)
    assert tuple(one(parse_degrees, "1°, 2°, 3°")) == (None, None)
    assert [one(hash_name, v) for v in ["a b", "!", "渋谷"]] == ["a_b", "user", "user_4a766797"]
    assert one(float_text, 139.0, "double") == "139.0" and one(float_text, 1e-05, "double") == "1e-05"
    assert one(round6, 35.6006865, "double") == round(35.6006865, 6)


def test_skipping_misshapen_segments_keeps_the_rest(spark):
    from trailmark.operators.flatten import candidate_rows
    from trailmark.plans.ingest import parsed_documents

    # Made-up document: one null visit between two good segments.
    doc = ('{"semanticSegments": [{"startTime": "2024-01-01T00:00:00Z", "visit": {"probability": 0.5}},'
           ' {"visit": null}, {"startTime": "2024-01-02T00:00:00Z", "visit": {"probability": 0.25}}]}')
    parsed = parsed_documents(_frame(spark, [("m.json", doc)]))
    assert candidate_rows(parsed).count() == 0
    rows = candidate_rows(parsed, skip_misshapen=True).orderBy("seq").collect()
    assert [(r["seq"], r["visit_probability"]) for r in rows] == [(0, 0.5), (1, 0.25)]


def test_documents_are_taken_apart_once(spark):
    from trailmark.operators.flatten import candidate_rows
    from trailmark.plans.ingest import parsed_documents
    from trailmark.sources import exports as src

    docs = _frame(spark, [("a.json", ANDROID), ("i.json", IPHONE)] + list(ODD.items()))
    parsed = parsed_documents(docs)
    plan = candidate_rows(parsed)._jdf.queryExecution().optimizedPlan().toString()
    assert "variant" not in plan  # rows come from plain columns, not from JSON values looked up row by row
    facts = ["path", "json_ok", "format", "errors", "warnings", "is_valid"]
    structure = src.with_structure(src.with_format(src.parse_exports(docs)))
    assert sorted(parsed.select(facts).collect()) == sorted(structure.select(facts).collect())


def test_complete_times_are_read_like_all_others(spark):
    from trailmark.functions.times import full_time_utc, to_utc

    texts = ["2024-01-01T09:00:00.123+09:00", "2024-02-29T23:59:59Z", "2024-01-01T00:00:00.5-07:30", "0001-01-01T00:00:00Z",
             "2024-02-30T00:00:00Z", "2024-01-01T24:00:00Z", "2024-01-01T23:59:60Z", "0000-01-01T00:00:00Z",
             "2024-01-01T00:00:00+19:00", "2024-01-01T00:00:00", "2024-01-01"]
    rows = spark.createDataFrame([(t,) for t in texts], "x string").select(
        "x", full_time_utc(F.col("x")).cast("string").alias("full"), to_utc(F.col("x")).cast("string").alias("utc")).collect()
    assert [r["x"] for r in rows if r["full"]] == texts[:4]
    assert all(r["full"] in (None, r["utc"]) for r in rows)


def test_reading_export_files_from_storage(spark, tmp_path):
    from trailmark.sources.exports import read_export_files

    folder = tmp_path / "incoming"
    folder.mkdir()
    (folder / "a.json").write_text(ANDROID, encoding="utf-8")
    (folder / "i.json").write_text(IPHONE, encoding="utf-8")
    docs = {r["path"].rsplit("/", 1)[-1]: r["doc"] for r in read_export_files(spark, str(folder)).collect()}
    assert docs == {"a.json": ANDROID, "i.json": IPHONE}
