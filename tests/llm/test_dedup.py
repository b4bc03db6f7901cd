"""Exact and near deduplication against brute-force versions on small tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spectraframe.llm import exact_dedup, near_dedup
from spectraframe.llm.components import connected_components

SCHEMA = "doc_id bigint, text string, row int, keep_id string"


def exact_expected(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id))
    best = {key: min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2] for key, members in groups.items()}
    return sorted(
        (
            (doc_id, best[key := re.sub(r"[\x20\x09-\x0D]", "", text or "")], len(groups[key]))
            for doc_id, text, *_ in rows
        ),
        key=str,
    )


# Made up for the test: ties, white space of every kind, nulls, repeated rows and a long text.
TEXTS = [(1, "a b", 0, "x"), (2, "ab", 0, "x"), (3, " a\tb\n", 1, "x"), (4, None, 1, None), (5, "", 1, "x"),
         (6, " \r\n", 1, "x"), (7, "a b", 1, "x"), (8, "é" * 50_000, 1, "x"), (9, "é " * 50_000, 1, "x"),
         (None, "ab", 1, "x"), (10, "same", 1, "x"), (10, "same", 1, "x"), (11, "alone", None, "x")]


def test_exact_copies_match_brute_force(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    marked = exact_dedup.mark_copies(exact_dedup.text_keys(docs)).collect()
    assert sorted(((r.id, r.keep_id, r.group_size) for r in marked), key=str) == exact_expected(TEXTS)
    kept = Counter(r.digest for r in marked if r.kept)
    assert set(kept.values()) == {1} and len(kept) == len({r.digest for r in marked})


def test_drop_copies_keeps_columns_and_one_row_of_repeated_rows(spark):
    docs = spark.createDataFrame(TEXTS, SCHEMA)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 7, 9, 10, 11]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_history_decides_for_known_texts_only(spark):
    history = spark.createDataFrame([(1, "old text"), (2, "oldtext")], "doc_id bigint, text string")
    new = spark.createDataFrame([(7, "old  text "), (8, "new"), (9, "n e w")], "doc_id bigint, text string")
    groups = exact_dedup.text_groups
    index = exact_dedup.build_index(groups(exact_dedup.text_keys(history)))
    found = exact_dedup.look_up(groups(exact_dedup.text_keys(new)), index).collect()
    assert sorted((r.keep_id, r.group_size, r.known) for r in found) == [(1, 2, True), (9, 2, False)]


def test_digests_alone_get_their_verdicts_from_the_index(spark):
    docs = spark.createDataFrame([(3, "a b"), (2, "ab"), (5, "c")], "doc_id bigint, text string")
    keys = exact_dedup.text_keys(docs)
    index = exact_dedup.build_index(exact_dedup.text_groups(keys).where("group_size > 1"))
    found = exact_dedup.look_up(keys.select("digest").distinct(), index).collect()
    assert sorted(((r.keep_id, r.group_size, r.known) for r in found), key=str) == [(3, 2, True), (None, None, False)]


def test_many_texts_meet_a_small_index_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "SHARD_DIGESTS", 100)
    rows = [(i, f"text {max(i, 1)}") for i in range(2_000)]  # only one text is repeated
    groups = exact_dedup.text_groups(exact_dedup.text_keys(spark.createDataFrame(rows, "doc_id bigint, text string")))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = exact_dedup.look_up(groups, exact_dedup.build_index(groups.where("group_size > 1")))
        placed = found.withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert [(r.keep_id, r.group_size) for r in placed if r.known] == [(0, 2)]
    assert sorted(r.keep_id for r in placed) == [0, *range(2, 2_000)]
    assert max(Counter(r.task for r in placed).values()) < 1_000


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = np.random.default_rng(1).integers(0, 256, (5_000, 32), np.uint8)
    function = exact_dedup.PerfectHash.build(digests)
    assert sorted(function.slots(digests)) == list(range(5_000))


def bag(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def near_expected(rows):
    bags, parent = [bag(text) for _, text in rows], list(range(len(rows)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(bags):
        for j in range(i):
            union = sum((a | bags[j]).values())
            if not union or sum((a & bags[j]).values()) / union >= 0.8:
                parent[max(root(i), root(j))] = min(root(i), root(j))
    classes = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        classes[root(i)].append(doc_id)
    return sorted((doc_id, min(ids), len(ids)) for ids in classes.values() for doc_id in ids)


@pytest.fixture(scope="module")
def families():
    """Texts made up for the test: families of edited copies, exact copies, short and empty texts."""
    pick = random.Random(5)

    def word():
        return "".join(pick.choices("abcdefgh", k=4))

    rows = []
    for size in (1, 2, 3, 12, 260):
        base = [word() for _ in range(150)]
        for _ in range(size):
            copy = list(base)
            for _ in range(pick.choice((0, 1, 1, 2))):
                copy[pick.randrange(150)] = word()
            rows.append(" ".join(copy))
    rows += ["", None, "  \n", "one", "One", "two words", "x " * 400, "x " * 390, "x " * 200]
    return list(enumerate(rows))


def test_near_copies_match_brute_force(spark, families):
    docs = spark.createDataFrame(families, "doc_id bigint, text string")
    marked = near_dedup.near_copies(near_dedup.bag_signatures(docs)).collect()
    assert sorted((r.id, r.class_id, r.class_size) for r in marked) == near_expected(families)
    assert sorted(r.id for r in marked if r.kept) == sorted({r.class_id for r in marked})


def test_copies_that_resemble_only_their_original_stay_together(spark, monkeypatch):
    """Made-up texts: each copy reaches 0.8 with the original but not with other copies, in many blocks."""
    monkeypatch.setattr(near_dedup, "BLOCK", 20)
    pick = random.Random(8)
    base = [str(pick.random()) for _ in range(300)]
    texts = [base]
    for _ in range(150):
        copy = list(base)
        for at in pick.sample(range(0, 300, 10), pick.choice((5, 6, 7))):
            copy[at] = str(pick.random())
        texts.append(copy)
    pick.shuffle(texts)
    rows = [(i, " ".join(words)) for i, words in enumerate(texts)]
    marked = near_dedup.near_copies(near_dedup.bag_signatures(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert sorted((r.id, r.class_id, r.class_size) for r in marked.collect()) == near_expected(rows)


def test_short_texts_are_signed_a_few_at_a_time():
    texts = pa.array(["ab c", None, ""] * 1_000)
    parts = list(near_dedup._text_slices(texts))
    assert max(len(offsets) - 1 for offsets, _ in parts) <= near_dedup.SLICE_TEXTS
    assert sum(len(offsets) - 1 for offsets, _ in parts) == 3_000
    assert b"".join(data.tobytes() for _, data in parts) == b"ab c" * 1_000


def test_rows_that_can_not_be_similar_are_in_different_sets():
    """Only rows of different classes with like signatures and sizes share a set."""
    rng = np.random.default_rng(3)
    one, other = rng.integers(0, 256, (2, near_dedup.COMPONENTS), np.uint8)
    sketches = np.array([one, other, one, one, other, one])
    sizes, classes = np.array([40, 40, 40, 40, 40, 400]), np.array([1, 2, 1, 3, 4, 5])
    sets = near_dedup._contested(np.array([9, 8, 7, 6, 5, 4]), sketches, sizes, classes, 0.8)
    assert sorted(x.tolist() for x in sets) == [[5, 8], [6, 7, 9]]


def test_drop_near_copies_keeps_the_columns(spark):
    text = " ".join(str(i) for i in range(100))
    rows = [(3, text, 1, "x"), (1, text + " more", 2, None), (None, "other", 3, "x"), (4, None, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, row int, id string")
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 4, None]
    assert near_dedup.drop_near_copies(docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(0, 60)]
    star = [(100, i) for i in range(101, 130)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(chain + star, "a bigint, b bigint")).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, **{i: 100 for i in range(101, 130)}}
