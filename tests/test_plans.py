"""What the optimizer makes of jobs over documents: each text is parsed once, however its rows are filtered."""

import pytest
from pyspark.sql import functions as F

from trailmark.functions.text import point_ewkt
from trailmark.operators import ordering
from trailmark.plans import gpx, ingest


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("job", [
    ingest.upload_overview, ingest.android_paths, ingest.iphone_visits, ingest.to_utc, ingest.check_timestamp, ingest.parse_degrees])
def test_filters_do_not_repeat_the_parse(spark, sf0001, job):
    plan = optimized(job(spark, sf0001))
    if job in (ingest.upload_overview, ingest.android_paths, ingest.iphone_visits):
        assert plan.count("MapInArrow") == 1 and "from_json" not in plan
    else:
        assert plan.count("from_json") == optimized(ingest.read_exports(spark, sf0001)).count("from_json")
    filters = [line for line in plan.splitlines() if line.lstrip(" :+-").startswith("Filter")]
    assert filters and max(map(len, filters)) < 1000


def test_bulk_load_lines_come_from_stored_rows(spark, sf0001):
    assert "from_json" not in optimized(ingest.write_copy_tsv(spark, sf0001))


def test_track_points_do_not_carry_their_track(spark):
    documents = spark.createDataFrame([("a", "b", "<gpx/>")], "path string, username string, doc string")
    above, _, below = optimized(gpx.parse_tracks(documents)).partition("Generate posexplode(points")
    assert "array_min" in below and "array_min" not in above and "points#" not in above


def test_reading_positions_does_not_count_rows_again(spark):
    rows = spark.createDataFrame([(2, "a"), (1, "a"), (3, "b"), (4, None)], "id int, username string")
    placed = ordering.positions(rows, [F.col("username").asc_nulls_last(), F.col("id")], group="username", group_size="size")
    assert "Aggregate" not in optimized(placed) and "Window" not in optimized(placed)
    found = [(r["id"], r["group_position"], r["size"]) for r in placed.orderBy("position").collect()]
    assert found == [(1, 0, 2), (2, 1, 2), (3, 0, 1), (4, 0, 1)]


def test_upload_report_reads_documents_once(spark, sf0001):
    assert optimized(ingest.ingest_report(spark, sf0001)).count("MapInArrow") == 1


def test_text_of_a_point_fits_compiled_code(spark):
    points = spark.createDataFrame([(35.5, 1e-05), (-0.00012, 1.5e7)], "lat double, lng double")
    texts = points.select(point_ewkt(F.col("lat"), F.col("lng")).alias("geom"))
    assert len(optimized(texts)) < 5000
    assert [r["geom"] for r in texts.collect()] == ["SRID=4326;POINT(1e-05 35.5)", "SRID=4326;POINT(15000000.0 -0.00012)"]
