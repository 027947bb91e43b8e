import datetime as dt
import os
import time
from functools import partial

import pytest

from trailmark.operators import stats
from trailmark.plans import history, movement
from trailmark.plans import timeline as T
from tests.oracle import assert_same

CASES = [
    ("check_coordinates", T.check_coordinates, T.CHECK_COORDINATES_SQL),
    ("check_probability", T.check_probability, T.CHECK_PROBABILITY_SQL),
    ("check_distance", T.check_distance, T.CHECK_DISTANCE_SQL),
    ("blank_to_null", T.blank_to_null, T.BLANK_TO_NULL_SQL),
    ("located", T.located, T.LOCATED_SQL),
    ("mappable", T.mappable, T.MAPPABLE_SQL),
    ("between_dates", partial(T.between_dates, start_date=dt.date(2024, 3, 1), end_date=dt.date(2024, 6, 30)), T.BETWEEN_DATES_SQL),
    ("last_days", T.last_days, T.LAST_DAYS_SQL),
    ("record_counts", T.record_counts, T.RECORD_COUNTS_SQL),
    ("type_distribution", T.type_distribution, T.TYPE_DISTRIBUTION_SQL),
    ("date_range", T.date_range, T.DATE_RANGE_SQL),
    ("top_activity_types", T.top_activity_types, T.TOP_ACTIVITY_TYPES_SQL),
    ("top_visit_types", T.top_visit_types, T.TOP_VISIT_TYPES_SQL),
    ("table_stats", T.table_stats, T.TABLE_STATS_SQL),
    ("coordinate_quality", T.coordinate_quality, T.COORDINATE_QUALITY_SQL),
    ("user_directory", T.user_directory, T.USER_DIRECTORY_SQL),
    ("database_stats", T.database_stats, T.DATABASE_STATS_SQL),
    ("latest_records", T.latest_records, T.LATEST_RECORDS_SQL),
    ("export_order", T.export_order, T.EXPORT_ORDER_SQL),
    ("thin_paths", partial(T.thin_paths, thin_rate=0.3), T.THIN_PATHS_SQL),
    ("iso_timestamps", T.iso_timestamps, T.ISO_TIMESTAMPS_SQL),
    ("export_names", T.export_names, T.EXPORT_NAMES_SQL),
    ("user_activity_distance", history.user_activity_distance, history.USER_ACTIVITY_DISTANCE_SQL),
    ("place_history", history.place_history, history.PLACE_HISTORY_SQL),
    ("map_tiles", history.map_tiles, history.MAP_TILES_SQL),
    ("daily_summary", movement.daily_summary, movement.DAILY_SUMMARY_SQL),
    ("impossible_moves", movement.impossible_moves, movement.IMPOSSIBLE_MOVES_SQL),
    ("deduplicate_timeline", history.deduplicate_timeline, history.DEDUPLICATE_TIMELINE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, sql)


@pytest.mark.parametrize("job", [T.for_users, T.between_dates, T.sample_records])
def test_filters_keep_every_row_unless_asked(spark, job):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert job(spark, folder).count() == spark.read.parquet(f"{folder}/timeline_data.parquet").count()


def test_thinning_removes_nothing_unless_asked(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert T.thin_paths(spark, folder).where("not kept").isEmpty()


def test_last_days_does_not_depend_on_the_local_time_zone(spark, sf001, monkeypatch):
    here = {r.id for r in T.last_days(spark, sf001).select("id").collect()}
    monkeypatch.setenv("TZ", "Asia/Tokyo")
    time.tzset()
    try:
        assert {r.id for r in T.last_days(spark, sf001).select("id").collect()} == here
    finally:
        monkeypatch.undo()
        time.tzset()


def test_approximate_statistics_are_exact_for_few_users(spark):
    names = ["", " ", "a", "A", None, None] + [f"user {i}" for i in range(90)]
    few = spark.createDataFrame([(n,) for n in names * 3], "username string")
    assert tuple(stats.approx_table_stats(few).first()) == (3 * len(names), 94)
    many = spark.range(300_000).selectExpr("cast(id % 150000 as string) username")
    total, users = stats.approx_table_stats(many).first()
    assert total == 300_000 and abs(users - 150_000) < 0.05 * 150_000
