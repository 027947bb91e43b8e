"""Streaming jobs fed in several files (batches), with late and repeated rows and a restart."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from trailmark.plans import social
from trailmark.streaming import follows as follows_stream
from trailmark.streaming import usernames as usernames_stream


def _split(spark, src, out_dir, order_col, parts):
    """Write a table as several files so the stream sees several batches.

    Rows go out in a shuffled order (latest first in the first file) so
    later batches hold rows that are older than ones already processed, and
    one row is repeated in the last file.
    """
    df = spark.read.parquet(src)
    n = df.count()
    ranked = df.withColumn("_k", F.row_number().over(Window.orderBy(F.col(order_col).desc(), F.xxhash64(*df.columns))))
    for i in range(parts):
        chunk = ranked.where((F.col("_k") - 1) % parts == i).drop("_k")
        if i == parts - 1:
            chunk = chunk.unionByName(ranked.where(F.col("_k") == 1).drop("_k"))
        chunk.coalesce(1).write.parquet(os.path.join(out_dir, f"part{i}"))
    return n


def test_follow_stream_equals_replay(spark, sf001, tmp_path):
    landing = str(tmp_path / "actions")
    os.makedirs(landing)
    _split(spark, f"{sf001}/follow_actions.parquet", str(tmp_path / "staging"), "requested_at", 3)
    work = str(tmp_path / "work")
    follows = f"{sf001}/follows.parquet"
    # Files arrive one at a time; the job is restarted after each arrival.
    for i in range(3):
        src = str(tmp_path / "staging" / f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"batch{i}-{name}"))
        follows_stream.run(spark, follows, landing, work)
    got = {(r[0], r[1]): r[2] for r in follows_stream.current(spark, work, follows).collect()}
    expected = {(r[0], r[1]): r[2] for r in social.apply_follow_actions(spark, sf001).collect()}
    assert got == expected


def test_username_stream_equals_batch(spark, sf001, tmp_path):
    landing = str(tmp_path / "changes")
    os.makedirs(landing)
    _split(spark, f"{sf001}/username_changes.parquet", str(tmp_path / "staging"), "changed_at", 3)
    work = str(tmp_path / "work")
    usernames = f"{sf001}/usernames.parquet"
    for i in range(3):
        src = str(tmp_path / "staging" / f"part{i}")
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(landing, f"batch{i}-{name}"))
        usernames_stream.run(spark, usernames, landing, work)
    got = {r[0]: (list(r[1]), r[2]) for r in social.names_per_account(usernames_stream.current(spark, work, usernames)).collect()}
    expected = {r[0]: (list(r[1]), r[2]) for r in social.upsert_usernames(spark, sf001).collect()}
    assert got == expected


def _record(row):
    return tuple(repr(value) for value in row)


def test_ingest_stream_equals_one_load(spark, sf001, tmp_path, monkeypatch):
    """Bodies, manifest rows and names arrive apart; a batch fails after its append and is repeated."""
    from trailmark.plans import ingest
    from trailmark.schema import TIMELINE_SCHEMA
    from trailmark.streaming import ingest as ingest_stream

    tables = {name: spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("upload_manifest", "export_files", "usernames")}
    manifest, bodies, names = tables.values()
    land = {name: str(tmp_path / name) for name in tables}
    for name, table in tables.items():
        table.limit(0).write.parquet(land[name])
    paths = {"manifest": land["upload_manifest"], "exports": land["export_files"], "usernames": land["usernames"],
             "timeline": f"{sf001}/timeline_data.parquet", "target": str(tmp_path / "timeline")}
    spark.createDataFrame([], TIMELINE_SCHEMA).write.parquet(paths["target"])
    work, half = str(tmp_path / "work"), F.abs(F.xxhash64("path")) % 2
    early = F.crc32("user_id") % 3 > 0
    steps = [(bodies.where(half == 0), "export_files"), (names.where(early), "usernames"), (manifest, "upload_manifest"),
             (bodies.where(half == 1), "export_files"), (names.where(~early | F.col("user_id").isNull()), "usernames")]
    for i, (rows, name) in enumerate(steps):
        rows.coalesce(1).write.mode("append").parquet(land[name])
        if i == 3:
            with monkeypatch.context() as broken:
                broken.setattr(ingest_stream.ingest, "_loaded_at", None)  # fails right after the append
                with pytest.raises(Exception):
                    ingest_stream.run(spark, paths, work)
        ingest_stream.run(spark, paths, work)
    got = ingest_stream.loaded_rows(spark, paths["target"]).drop("id")
    expected = ingest.ingest_exports(spark, sf001)
    assert sorted(map(_record, got.collect())) == sorted(map(_record, expected.select(*got.columns).collect()))
    ids = [row[0] for row in spark.read.parquet(paths["target"]).select("id").collect()]
    top = spark.read.parquet(paths["timeline"]).agg(F.max("id")).first()[0]
    assert len(ids) == len(set(ids)) and min(ids) == top + 1
    report = ingest_stream.report(spark, paths, work)
    assert sorted(map(_record, report.collect())) == sorted(
        map(_record, ingest.ingest_report(spark, sf001).select(*report.columns).collect()))


def test_foreign_rows_count_however_old_their_file_is(spark, sf0001, tmp_path):
    from trailmark.plans import ingest

    target = str(tmp_path / "timeline")
    stored = spark.read.parquet(f"{sf0001}/timeline_data.parquet")
    stored.write.parquet(target)
    ingest.append_timeline(spark, sf0001, target_table=target)
    stored.limit(1).withColumn("id", F.lit(10_000_000).cast("long")).coalesce(1).write.parquet(str(tmp_path / "old"))
    name = next(n for n in os.listdir(tmp_path / "old") if n.endswith(".parquet"))
    os.utime(tmp_path / "old" / name, (0, 0))
    os.link(tmp_path / "old" / name, os.path.join(target, name))
    assert ingest.append_timeline(spark, sf0001, target_table=target).agg(F.min("id")).first()[0] == 10_000_001


def test_repeated_appends_number_above_previous_loads(spark, sf001, tmp_path):
    from trailmark.plans import ingest

    target = str(tmp_path / "timeline")
    spark.read.parquet(f"{sf001}/timeline_data.parquet").write.parquet(target)
    top = spark.read.parquet(target).agg(F.max("id")).first()[0]
    first = ingest.append_timeline(spark, sf001, target_table=target)
    ids1 = sorted(r["id"] for r in first.collect())
    second = ingest.append_timeline(spark, sf001, target_table=target)
    ids2 = sorted(r["id"] for r in second.collect())
    assert ids1 == list(range(top + 1, top + 1 + len(ids1)))
    assert ids2 == list(range(ids1[-1] + 1, ids1[-1] + 1 + len(ids2)))
    assert spark.read.parquet(target).count() == spark.read.parquet(f"{sf001}/timeline_data.parquet").count() + 2 * len(ids1)


def test_appends_see_foreign_rows_and_leave_no_half_load(spark, sf0001, tmp_path, monkeypatch):
    from trailmark.plans import ingest

    target = str(tmp_path / "timeline")
    stored = spark.read.parquet(f"{sf0001}/timeline_data.parquet")
    stored.write.parquet(target)
    ingest.append_timeline(spark, sf0001, target_table=target)
    top = spark.read.parquet(target).agg(F.max("id")).first()[0]
    stored.limit(1).withColumn("id", F.lit(top + 500)).write.mode("append").parquet(target)
    before = spark.read.parquet(target).count()

    def fail(*args):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(ingest, "_report_from", fail)
        with pytest.raises(OSError):
            ingest.append_timeline(spark, sf0001, target_table=target)
    assert spark.read.parquet(target).count() == before
    assert ingest.append_timeline(spark, sf0001, target_table=target).agg(F.min("id")).first()[0] == top + 501
