"""Toxicity, source mixing and vector search on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from spectraframe.llm import source_mixing, toxicity, vector_search


def labelled(spark, penalty):
    """Made up for the test: insults are toxic, and one group is named more often in toxic texts."""
    pick, rows = random.Random(3), []
    words = [f"w{i}" for i in range(300)]
    for i in range(1_200):
        toxic = i % 3 == 0
        text = pick.choices(words, k=20)
        text += ["awful"] if toxic and pick.random() < 0.7 else []
        text += ["muslims"] if pick.random() < (0.7 if toxic else 0.05) else []
        rows.append((i, " ".join(text), int(toxic)))
    table = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    return toxicity.fit_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), penalty=penalty)


def scores(spark, model, texts):
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, score string")
    return [r.score for r in model.score(docs).collect()]


def test_swapping_groups_changes_little(spark):
    neutral = ["w1 w2 muslims w3", "w1 w2 christians w3", "w1 awful w3", None, ""]
    plain, fair = (scores(spark, labelled(spark, p), neutral) for p in (0.0, 10.0))
    assert abs(fair[0] - fair[1]) < abs(plain[0] - plain[1]) / 4
    assert fair[2] > 0.5 > fair[0] and fair[3] == fair[4]
    assert all(0 <= s <= 1 for s in fair)


def test_one_class_or_no_labels_give_the_base_rate(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 0), (2, None)], "doc_id bigint, toxic int")
    for known, expected in ((labels, 1 / 3), (labels.limit(0), 1 / 2)):
        assert scores(spark, toxicity.fit_toxicity(docs, known), ["a"]) == pytest.approx([expected])
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels)).columns == docs.columns


def test_held_out_accuracy(spark, data_root):

    def read(name):
        return spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet")

    docs, labels = read("documents"), read("labels").withColumn("held", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    model = toxicity.fit_toxicity(docs, labels.where("not held"))
    found = model.score(docs.join(labels.where("held"), "doc_id")).select("toxic", "score").collect()
    right = sum((r.score >= 0.5) == bool(r.toxic) for r in found)
    assert right / len(found) > 0.97


def test_sources_reach_their_weights(spark):
    rows = [(i, "abc"[min(2, i % 7)], i, i) for i in range(21_000)] + [(None, None, 1, 1), (None, None, 2, 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, rate int, mix_copy int")
    weights = {"a": 2.0, "b": 1.0, "c": 1.0}
    rates = source_mixing.repetition_rates(docs, weights)
    mixed = source_mixing.mix_sources(docs, rates, copy="number")
    found = mixed.collect()
    shares = Counter(r.source for r in found)
    assert mixed.columns == [*docs.columns, "number"]
    for source, weight in weights.items():
        assert shares[source] / 21_002 == pytest.approx(weight / 4, rel=0.05)
    copies = Counter(r.doc_id for r in found if r.source == "a")
    rate = next(r.rate for r in rates.collect() if r.mixed_source == "a")
    times = [copies[i] for i in range(0, 21_000, 7)]
    assert np.var(times) == pytest.approx(rate, rel=0.15)  # a Poisson number varies by its mean
    assert sorted(map(str, found)) == sorted(map(str, source_mixing.mix_sources(docs, rates, copy="number").collect()))
    assert source_mixing.mix_sources(docs.limit(0), source_mixing.repetition_rates(docs.limit(0))).count() == 0


def test_nearest_vectors(spark):
    random_ = np.random.default_rng(2)
    vectors = random_.normal(size=(1_500, 16)).astype(np.float32)
    vectors[100:900] = vectors[100]  # one very frequent vector
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [1.0] * 3, [float("inf")] * 16]
    rows += [(2_000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank int")
    found = vector_search.nearest(table, table.where("vec_id % 50 = 0")).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    right = 0
    for query in range(0, 1_500, 50):
        near = np.round(unit @ unit[query], 12)
        near[query] = -2
        expected = np.lexsort((np.arange(1_500), -near))[:5].tolist()
        mine = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.rank for r in mine] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(near[r.vec_id]) for r in mine)
        right += len({r.vec_id for r in mine} & set(expected))
    assert len(found) == 150 and right / 150 >= 0.9
    assert vector_search.nearest(table.limit(0), table).count() == 0
    assert vector_search.nearest(table.limit(3), table.limit(3)).count() == 6


def test_many_queries_meet_a_shard_in_several_tasks(spark, monkeypatch):
    def task_number(ids, vectors, query_ids, queries, rotations, k):
        return query_ids, query_ids, np.full(len(query_ids), TaskContext.get().partitionId())

    rows = [(i, v.tolist()) for i, v in enumerate(np.random.default_rng(6).normal(size=(400, 8)))]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    whole = vector_search.nearest(table, table).collect()
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 400)
    assert sorted(whole) == sorted(vector_search.nearest(table, table).collect())
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 40)
    monkeypatch.setattr(vector_search, "search_shard", task_number)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = Counter(r.score for r in vector_search.nearest(table, table).collect())
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(tasks.values()) == 400 and len(tasks) > 2


def test_every_code_within_the_radius_is_found():
    codes = np.random.default_rng(4).integers(0, 256, (500, 4), np.uint8)
    index = vector_search.CodeIndex(codes)
    bits = np.unpackbits(codes, axis=1)
    for radius in (0, 3, 7, 12, 32):
        expected = np.flatnonzero((bits != bits[7]).sum(axis=1) <= radius)
        assert index.within(codes[7], radius).tolist() == expected.tolist()
