import datetime as dt
import glob
import json
import math
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from trailmark.plans import exports, ingest, timeline
from trailmark.plans.workspace import output_root

MAPPABLE = ("latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude) "
            "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)")


def _rows(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW timeline_data AS SELECT * FROM read_parquet('{folder}/timeline_data.parquet')")
    return con.execute(sql).fetchall()


def _iso(t):
    if t is None:
        return None
    t = t.astimezone(dt.timezone.utc)
    return t.strftime("%Y-%m-%dT%H:%M:%S") + (f".{t.microsecond:06d}" if t.microsecond else "") + "+00:00"


def test_full_features_carry_non_null_columns(spark, sf001):
    got = {r["id"]: json.loads(r["feature"]) for r in exports.geojson_features(spark, sf001).collect()}
    cols = ["id", "type", "start_time", "end_time", "point_time", "latitude", "longitude", "visit_probability",
            "visit_placeid", "visit_semantictype", "activity_distancemeters", "activity_type", "activity_probability",
            "username"]
    rows = _rows(sf001, f"SELECT {', '.join(cols)} FROM timeline_data WHERE {MAPPABLE}")
    assert len(rows) == len(got)
    for row in rows:
        record = dict(zip(cols, row))
        feature = got[record["id"]]
        assert feature["type"] == "Feature"
        assert feature["geometry"] == {"type": "Point", "coordinates": [record["longitude"], record["latitude"]]}
        expected = {k: (_iso(v) if k.endswith("_time") else v) for k, v in record.items() if v is not None}
        props = feature["properties"]
        assert set(props) == set(expected)
        for k, v in expected.items():
            if isinstance(v, float) and math.isnan(v):
                assert math.isnan(props[k])
            else:
                assert props[k] == v, (k, props[k], v)


def test_slim_and_compact_keys(spark, sf001):
    slim = [json.loads(r["feature"]) for r in exports.export_user_slim(spark, sf001).limit(500).collect()]
    for f in slim:
        p = f["properties"]
        assert {"type", "start_time", "end_time", "username"} <= set(p)
        if "visit_probability" in p:
            assert p.get("visit_semantictype") and p["visit_probability"] != 0
        if "activity_probability" in p:
            assert p.get("activity_type") and p["activity_probability"] != 0
        assert set(p) <= {"type", "start_time", "end_time", "username", "visit_semantictype", "visit_probability",
                          "activity_type", "activity_probability"}
    compact = exports.export_compact(spark, sf001).collect()
    assert [r["position"] for r in compact] == list(range(len(compact))) or sorted(r["position"] for r in compact) == list(range(len(compact)))
    for r in compact:
        p = json.loads(r["feature"])["properties"]
        assert {"u", "t", "ts"} <= set(p) <= {"u", "t", "ts", "v", "a"}


def test_compact_values_match_exact_rounding(spark, sf001):
    got = {r["id"]: r for r in timeline.compact_values(spark, sf001).collect()}
    for id_, lat, lng, start in _rows(sf001, f"SELECT id, latitude, longitude, start_time FROM timeline_data WHERE {MAPPABLE}"):
        r = got[id_]
        assert r["lat6"] == round(lat, 6) and r["lng6"] == round(lng, 6)
        expected = None if start is None else int((start - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds())
        assert r["ts"] == (expected or None)


def test_feature_collection_chunks_round_trip(spark, sf001):
    chunks = exports.write_feature_collection(spark, sf001, max_features=1000).orderBy("chunk").collect()
    features = exports.export_all(spark, sf001).orderBy("position").collect()
    assert sum(c["features"] for c in chunks) == len(features)
    assert [c["first_position"] for c in chunks] == [i * 1000 for i in range(len(chunks))]
    root = output_root(spark)
    newest = sorted(glob.glob(os.path.join(root.replace("file:", ""), "feature_collection", "run-*")))[-1]
    texts = []
    for c in chunks:
        part = glob.glob(os.path.join(newest, "chunks", f"chunk={c['chunk']}", "part-*"))
        body = "".join(open(p, encoding="utf-8").read() for p in sorted(part))
        doc = json.loads(body)
        assert doc["type"] == "FeatureCollection"
        texts.extend(json.dumps(f, sort_keys=True) for f in doc["features"])
    assert texts == [json.dumps(json.loads(f["feature"]), sort_keys=True) for f in features]


def test_thinning_does_not_depend_on_partitioning(spark, sf001):
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    a = {r["id"]: (r["position"], r["kept"]) for r in timeline.thin_paths(spark, sf001, 0.3).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    b = {r["id"]: (r["position"], r["kept"]) for r in timeline.thin_paths(spark, sf001, 0.3).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert a == b
    assert sorted(p for p, _ in a.values()) == list(range(len(a)))


def test_sample_is_repeatable_and_near_rate(spark, sf001):
    n = timeline.record_counts(spark, sf001).agg(F.sum("records")).first()[0]
    first = {r["id"] for r in timeline.sample_records(spark, sf001, 0.5, 7).select("id").collect()}
    second = {r["id"] for r in timeline.sample_records(spark, sf001, 0.5, 7).select("id").collect()}
    assert first == second
    assert abs(len(first) - 0.5 * n) <= 4 * math.sqrt(n * 0.25) + 1
    assert timeline.sample_records(spark, sf001, 1.0).count() == n
    assert timeline.sample_records(spark, sf001, 0.05).count() == n


def test_copy_lines_round_trip(spark, sf001, tmp_path):
    from trailmark.sinks.tsv import read_lines

    out = str(tmp_path / "lines")
    lines = ingest.write_copy_tsv(spark, sf001, out_dir=out)
    mine = sorted(r["line"] for r in lines.collect())
    back = sorted(r["line"] for r in read_lines(spark, out).collect())
    assert mine == back
    assert all(len(line.split("\t")) == 19 for line in mine if '"' not in line)


def test_point_text_matches_shortest_repr(spark, sf001):
    got = {r["id"]: r["geom"] for r in timeline.point_ewkt(spark, sf001).collect()}
    for id_, lat, lng in _rows(sf001, "SELECT id, latitude, longitude FROM timeline_data"):
        ok = lat is not None and lng is not None and lat != 0 and lng != 0
        assert got[id_] == (f"SRID=4326;POINT({lng!r} {lat!r})" if ok else None)


def test_copy_lines_keep_outer_white_space(spark, tmp_path):
    from trailmark.sinks.tsv import LOAD_FIELDS, read_lines

    row = {name: " lead and trail " if name == "username" else None for name in LOAD_FIELDS}
    fields = spark.createDataFrame([row], ", ".join(f"{name} string" for name in LOAD_FIELDS))
    fields.write.option("sep", "\t").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(
        str(tmp_path / "lines"))
    assert " lead and trail " in read_lines(spark, str(tmp_path / "lines")).first()["line"]


def test_an_export_without_features_is_a_valid_collection(spark, tmp_path):
    import json

    from trailmark.sinks.geojson import write_collections

    none = spark.createDataFrame([], "position bigint, feature string")
    assert write_collections(none, str(tmp_path / "chunks"), metadata={"total_features": 0}).first()["features"] == 0
    text = spark.read.text(str(tmp_path / "chunks" / "chunk=0")).first()["value"]
    assert json.loads(text) == {"type": "FeatureCollection", "metadata": {"total_features": 0}, "features": []}


def test_every_user_file_is_valid_alone(spark, tmp_path):
    from trailmark.operators.geojson import full_feature
    from trailmark.schema import TIMELINE_SCHEMA

    # "a b" and "a_b" share a hash name; "many" fills several files.
    names = ["a b"] * 2 + ["a_b"] + ["many"] * 25 + [None]
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    rows = [{"id": i, "username": n, "latitude": 35.0, "longitude": 139.0, "start_time": start + dt.timedelta(hours=i)}
            for i, n in enumerate(names)]
    spark.createDataFrame(rows, TIMELINE_SCHEMA).write.parquet(str(tmp_path / "timeline_data.parquet"))
    out = str(tmp_path / "out")
    features, files = exports.write_user_exports(spark, str(tmp_path), full_feature(), out, max_features=10)
    assert features.count() == 28
    sizes = {}
    for f in files.collect():
        (path,) = glob.glob(f"{out}/users/folder={f['folder']}/chunk={f['chunk']}/part-*")
        text = open(path, encoding="utf-8").read()
        doc = json.loads(text)
        assert len(text.encode()) == f["bytes"] + 1
        assert doc["metadata"]["username"] == f["username"]
        assert doc["metadata"]["total_features"] == names.count(f["username"])
        ids = [x["properties"]["id"] for x in doc["features"]]
        assert ids == sorted(ids, reverse=True) and {names[i] for i in ids} == {f["username"]}
        sizes.setdefault(f["username"], []).append(len(ids))
    assert {n: sorted(s) for n, s in sizes.items()} == {"a b": [2], "a_b": [1], "many": [5, 10, 10]}


def test_user_export_of_one_user(spark, sf001):
    everyone = {r["username"]: r["features"] for r in exports.export_per_user(spark, sf001).collect()}
    assert everyone == dict(_rows(sf001, f"SELECT username, count(*) FROM timeline_data WHERE {MAPPABLE} AND username IS NOT NULL GROUP BY 1"))
    assert [(r["username"], r["features"]) for r in exports.export_per_user(spark, sf001, "kumo_walker").collect()] == [
        ("kumo_walker", everyone["kumo_walker"])]


def test_files_of_a_local_folder_need_no_process_each(spark, tmp_path):
    from trailmark.sinks.geojson import write_files

    def started() -> int:
        with open("/proc/stat") as stat:
            return int(next(line for line in stat if line.startswith("processes")).split()[1])

    texts = spark.range(400).selectExpr("concat('user-', id) AS folder", "0 AS chunk", "concat('text ü ', id) AS value")
    texts.count()
    before = started()
    write_files(texts, f"file:{tmp_path}/files")
    assert started() - before < 800
    found = {(r["folder"], r["chunk"], r["value"]) for r in spark.read.text(f"{tmp_path}/files").collect()}
    assert found == {(f"user-{i}", 0, f"text ü {i}") for i in range(400)}
    with pytest.raises(FileExistsError):
        write_files(texts, f"file:{tmp_path}/files")
