import datetime as dt

from trailmark.plans import gpx
from trailmark.schema import TIMELINE_SCHEMA

# Made up for the test: two segments with a bad latitude and a bad time, an empty track, and a broken document.
TRACKS = """<?xml version="1.0"?>
<gpx version="1.1" creator="test" xmlns="http://www.topografix.com/GPX/1/1"><metadata><name>x</name></metadata>
<trk><name>Run &amp; walk</name>
<trkseg><trkpt lat="35.1" lon="139.2"><ele>12.5</ele><time>2024-05-01T10:00:00.000001Z</time></trkpt>
<trkpt lat="95" lon="139.2"><time>2024-05-01T09:00:00+00:00</time></trkpt></trkseg><trkseg/>
<trkseg><trkpt lat="0" lon="0"><time>soon</time></trkpt></trkseg></trk>
<trk><name>empty</name></trk></gpx>"""


def test_tracks_are_loaded_with_new_ids(spark, tmp_path):
    documents = spark.createDataFrame(
        [("a.gpx", "ann", TRACKS), ("b.gpx", "bob", "<gpx><trk>"), ("c.gpx", "cy", "<gpx></gpx>")], "path string, username string, doc string")
    target = str(tmp_path / "timeline_data.parquet")
    spark.createDataFrame([{"id": 41}], TIMELINE_SCHEMA).write.parquet(target)
    got = gpx.ingest_gpx(spark, documents, target).orderBy("_gpx_point_sequence").collect()

    first, last = (dt.datetime(2024, 5, 1, h, tzinfo=dt.timezone.utc).timestamp() for h in (9, 10))
    assert [(r["username"], r["latitude"], r["_gpx_track_name"], r["_gpx_elevation"], r["_gpx_point_sequence"]) for r in got] == [
        ("ann", 35.1, "Run & walk", 12.5, 0), ("ann", 0.0, "Run & walk", None, 2)]
    assert {(r["start_time"].timestamp(), round(r["end_time"].timestamp() - last, 6)) for r in got} == {(first, 1e-6)}
    assert got[1]["point_time"] is None
    assert sorted(r["id"] for r in spark.read.parquet(target).select("id").collect()) == [41, 42, 43]

    issues = {(r["path"], r["issue"]) for r in gpx.parse_tracks(documents).where("issue is not null").collect()}
    assert issues == {("a.gpx", "latitude_out_of_range"), ("b.gpx", "malformed_document")}
