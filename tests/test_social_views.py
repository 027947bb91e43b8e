import os
from functools import partial

import pytest

from trailmark.plans import exports as X
from trailmark.plans import ingest as I
from trailmark.plans import maintenance as M
from trailmark.plans import social as S
from trailmark.plans import takeout
from trailmark.plans import views as V
from tests.oracle import assert_same

CASES = [
    ("admit_files", I.admit_files, I.ADMIT_FILES_SQL),
    ("resolve_owner", I.resolve_owner, I.RESOLVE_OWNER_SQL),
    ("following_list", S.following_list, S.FOLLOWING_LIST_SQL),
    ("mutual_follows", S.mutual_follows, S.MUTUAL_FOLLOWS_SQL),
    ("follow_suggestions", S.follow_suggestions, S.FOLLOW_SUGGESTIONS_SQL),
    ("account_takeout", takeout.account_takeout, takeout.ACCOUNT_TAKEOUT_SQL),
    ("follow_status", S.follow_status, S.FOLLOW_STATUS_SQL),
    ("user_profiles", S.user_profiles, S.USER_PROFILES_SQL),
    ("add_follows", S.add_follows, S.ADD_FOLLOWS_SQL),
    ("remove_follows", S.remove_follows, S.REMOVE_FOLLOWS_SQL),
    ("apply_follow_actions", S.apply_follow_actions, S.APPLY_FOLLOW_ACTIONS_SQL),
    ("upsert_usernames", S.upsert_usernames, S.UPSERT_USERNAMES_SQL),
    ("visible_timeline", V.visible_timeline, V.VISIBLE_TIMELINE_SQL),
    ("timeline_summary", V.timeline_summary, V.TIMELINE_SUMMARY_SQL),
    ("map_stats", V.map_stats, V.MAP_STATS_SQL),
    ("map_points", V.map_points, V.MAP_POINTS_SQL),
    ("timeline_page", V.timeline_page, V.TIMELINE_PAGE_SQL),
    ("delete_user_data", partial(M.delete_user_data, users=["kumo_walker", "no such user"]), M.DELETE_USER_DATA_SQL),
    ("init_tables", M.init_tables, M.INIT_TABLES_SQL),
    ("estimate_export", X.estimate_export, X.ESTIMATE_EXPORT_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, name, job, sql, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_same(job(spark, folder), folder, sql)


def test_one_question_gets_the_answer_of_the_stored_request(spark, sf001):
    stored = V.timeline_summary(spark, sf001).where("total_records > 0").orderBy("request_id").first()
    asked = spark.read.parquet(f"{sf001}/view_requests.parquet").where(f"request_id = {stored['request_id']}").first()
    question = (asked["viewer"], asked["target"])
    assert V.timeline_summary(spark, sf001, question=question).collect()[0][1:] == stored[1:]
    page = V.timeline_page(spark, sf001, limit=5, question=question)
    assert {r["target"] for r in page.collect()} == {stored["target"]}
    assert f"EqualTo(username,{stored['target']})" in page._jdf.queryExecution().toString()
    stranger = V.map_stats(spark, sf001, ("no such viewer", stored["target"])).collect()
    assert [(r["request_id"], r["allowed"], r["located_records"]) for r in stranger] == [(None, False, None)]


def test_takeout_copies_rows_unchanged_for_one_account(spark, sf001, tmp_path):
    out = str(tmp_path / "takeout")
    edges = spark.read.parquet(f"{sf001}/follows.parquet")
    everyone = takeout.account_takeout(spark, sf001).where("table_name = 'follows'").orderBy("records").collect()
    account, count = everyone[-1]["user_id"], everyone[-1]["records"]
    mine = takeout.account_takeout(spark, sf001, account, out).collect()
    assert {r["user_id"] for r in mine} == {account}
    copied = spark.read.parquet(f"{out}/follows").where(f"account = '{account}'").drop("account")
    assert copied.count() == count and copied.exceptAll(edges).isEmpty()
