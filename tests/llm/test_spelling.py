"""Spelling variants against comparing every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spectraframe.llm.spelling import NEAR_AT_ONCE, group_spellings, scan_groups, within_one_edit, word_counts


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@settings(max_examples=300, deadline=None)
@given(st.sets(st.text("abé", max_size=7), max_size=30).map(sorted))
def test_scan_finds_every_near_pair(words):
    pairs = [(i, j) for i in range(len(words)) for j in range(i + 1, len(words)) if near(words[i], words[j])]
    assert sorted(within_one_edit(words)) == pairs


def expected(texts, least_length, least_count, ratio):
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    rows, forms = {}, {}
    for word, n in counts.items():
        others = sorted((-m, other) for other, m in counts.items() if near(word, other))
        if others and -others[0][0] >= ratio * n:
            forms[word] = others[0][1]
        rows[word] = n, len(others)
    for word in rows:
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows[word] = form, root, *rows[word], counts.get(form)
    return rows


@pytest.mark.parametrize("group_words", [3, 5_000])
def test_groups_match_brute_force(spark, group_words):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(3, 7))) for _ in range(150)]
    texts = [None, "", " ", "1 2", "ÀÀÀÀ àààà ÀÀÀÀ", "x" * 100_000]
    texts += [" ".join(rng.choice((str.upper, str.lower))(words[int(150 * rng.random() ** 5)]) for _ in range(60)) for _ in range(40)]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i, t, "w") for i, t in enumerate(texts)], "doc_id int, text string, word string")
    found = group_spellings(docs, least_length=4, least_count=2, least_ratio=3, group_words=group_words).collect()
    assert {r.word: tuple(r)[1:] for r in found} == expected(texts, 4, 2, 3) and len(found) == len({r.word for r in found})


def test_empty_table(spark):
    assert group_spellings(spark.createDataFrame([], "text string")).count() == 0


def test_tasks_hold_a_bounded_number_of_near_words():
    words = ["".join(x) for x in product("abcdefgh", repeat=3)]  # each is near 21 others
    groups = pa.RecordBatch.from_pylist([{"members": [{"rest": w, "word": w + end, "n": 7} for w in words]} for end in "xyz"])
    found = [batch.to_pylist() for batch in scan_groups([groups])]
    assert len(found) == 2 and max(map(len, found)) == NEAR_AT_ONCE
    pairs = {(row["word"], row["near"]) for batch in found for row in batch}
    assert len(pairs) == 3 * len(words) * 21 and all(near(*pair) for pair in pairs)


def test_words_are_counted_without_sending_texts_to_python(spark, capsys):
    docs = spark.createDataFrame([("Words, words; WÖRDS wörds a",), (None,)], "text string")
    counts = word_counts(docs, least_length=2)
    assert {tuple(row) for row in counts.collect()} == {("words", 2), ("wÖrds", 1), ("wörds", 1)}
    counts.explain()
    assert "InArrow" not in capsys.readouterr().out
