"""Operators that look at many rows at once; all texts are made up for the test."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from trailmark.llm import mixing, nearest, quality_model, toxicity


def test_sources_meet_their_targets(spark):
    rows = [(i, "word " * (i % 7), None if i % 5 == 4 else f"s{i % 5}", "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, size string")
    mixed = mixing.mix(docs).collect()
    taken, target = defaultdict(int), {}
    for row in mixed:
        taken[row.source] += row.taken
        target[row.source] = row.target
        assert 0 <= row.taken <= 2 * row["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, mixed)) == sorted(map(str, mixing.mix(docs.repartition(7)).collect()))
    words = mixing.mixed_documents(docs).select(F.sum(mixing.word_count(F.col("text")))).first()[0]
    assert words == sum(taken.values())
    assert mixing.mix(docs.limit(0)).isEmpty()


def test_shards_get_the_words_dealt_to_them(spark, tmp_path):
    rng = random.Random(8)
    texts = [" ".join(f"{i}.{k}" for k in range(rng.choice([0, 3, 200, 20_000]))) for i in range(60)]
    docs = spark.createDataFrame([(i, t, f"s{i % 3}") for i, t in enumerate(texts)], "doc_id bigint, text string, source string")
    sizes = [sum(len(t.split()) for t in texts[i::3]) for i in range(3)]
    plan = mixing.plan_sources([(f"=s{i}", n) for i, n in enumerate(sizes)], mixing.WEIGHTS, mixing.VOLUME, 8, mixing.SEED)
    wanted = {(key[1:], shard): end - start for key, *_, ends in plan for shard, (start, end) in enumerate(zip([0, *ends], ends))}
    dealt, pieces = defaultdict(int), []
    for row in mixing.mix(docs, shards=8).collect():
        assert row.taken == sum(d.words for d in row.draws)
        for draw in row.draws:
            dealt[row.source, draw.shard] += draw.words
            pieces.append(" ".join(texts[row.doc_id].split()[draw.skipped:draw.skipped + draw.words]))
    assert dealt == {k: n for k, n in wanted.items() if n}
    assert sorted(r.text.strip() for r in mixing.mixed_documents(docs, shards=8).collect()) == sorted(pieces)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert {"shard", "words"} <= set(mixing.document_mix(spark, str(tmp_path)).schema["draws"].dataType.elementType.names)


def test_quotas_are_split_exactly():
    quotas = np.array([1000, 0, 37])
    dealt = mixing.split_quotas(quotas, 7, np.random.default_rng(0))
    assert dealt.shape == (7, 3) and (dealt.sum(axis=0) == quotas).all() and (dealt >= 0).all()


def test_neighbours_against_all_pairs(spark):
    vectors = np.random.default_rng(2).standard_normal((900, 24)).astype(np.float32)
    vectors[5] = vectors[6] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(1001, None), (1002, [0.0] * 24), (1003, [float("nan")] * 24), (None, [1.0] * 24), (0, rows[0][1])]
    found = nearest.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), F.col("vec_id") % 100 == 0).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len(set(own.vec_id) & set(np.lexsort((np.arange(900), distance))[:10].tolist()))
        np.testing.assert_allclose(own.sort_values("rank").score, distance[own.sort_values("rank").vec_id], rtol=1e-12)
    assert len(found) == 90 and hits >= 81
    assert found[found.query_id == 0].sort_values("rank").vec_id.tolist()[:2] == [5, 6]


@pytest.mark.parametrize("job,label,accuracy", [
    (quality_model.document_quality, "quality", 0.95), (toxicity.document_toxicity, "toxic", 0.94)])
def test_held_out_accuracy(spark, job, label, accuracy):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = job(spark, folder).where("held_out").join(labels, "doc_id").where(F.col(label).isNotNull())
    assert found.select(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= accuracy


def test_long_clean_texts_are_not_toxic(spark):
    """Held-out clean texts strung together stay unflagged, while one toxic text among them still shows."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    documents, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    model = toxicity.fit(documents, labels)
    rows = documents.join(labels, "doc_id").where(toxicity.held_out()).where("text is not null").orderBy("doc_id").collect()
    texts = {kind: [row.text for row in rows if row.toxic == kind] for kind in (0, 1)}
    clean = [" ".join(texts[0][i:i + 15]) for i in range(0, 600, 15)]
    mixed = [f"{text} {toxic}" for text, toxic in zip(clean, texts[1])]
    assert (model.score(clean) >= 0.5).mean() <= 0.2
    assert (model.score(mixed) >= 0.5).mean() >= 0.5


def test_pipeline_runs_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert corpus_pipeline.run(spark, folder).where("length > 1024").isEmpty()
