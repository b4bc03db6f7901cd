"""Token links against plain counting with the tokenizers' own libraries."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spectraframe.llm import token_alignment
from spectraframe.llm.byte_tokens import ByteTokenizer, byte_signs

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the test: spacing, control characters, special tokens' strings and several scripts.
SIGNS = ["a", "the ", " ", "\n", "\t", "\r\n", "é", "日", "🙂", "\x1c", "\x85", "　", "▁", "<s>", "<|endoftext|>", "'s", "12", "word", "."]


@pytest.fixture(scope="module")
def libraries():
    a, b = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    a.encode_special_tokens = True
    signs = byte_signs()
    a_bytes = {i: bytes(signs[s] for s in token) for token, i in a.get_vocab().items() if i != 50256}
    b_bytes = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in range(32_000)]
    return a, b, a_bytes, b_bytes


def plain_groups(libraries, text):
    a, b, a_bytes, b_bytes = libraries
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    data = [[x[i] for i in side] for x, side in zip((a_bytes, b_bytes), ids)]
    if {b"".join(side) for side in data} != {(" " + text).encode()}:
        return []
    ends = [list(accumulate(map(len, side))) for side in data]
    groups, done = [], [0, 0]
    for cut in sorted(set(ends[0]) & set(ends[1])):
        upto = [side.index(cut) + 1 for side in ends]
        groups.append([side[x:y] for side, x, y in zip(ids, done, upto)])
        done = upto
    return groups


def written(groups):
    return ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)


@pytest.fixture(scope="module", params=[True, False])
def tokenizer(request):
    with open(BYTES, encoding="utf-8") as file:
        return ByteTokenizer(file.read(), special=request.param)


@settings(max_examples=300, deadline=None)
@given(text=st.lists(st.sampled_from(SIGNS), max_size=20).map("".join))
def test_fast_ids_equal_the_library(tokenizer, text):
    assert tokenizer.fast is not None
    assert tokenizer.encode(text).tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids


@settings(max_examples=200, deadline=None)
@given(st.sets(st.integers(0, token_alignment.SEGMENT_DOCS - 1), max_size=900))
def test_bitmaps_round_trip(places):
    places = np.array(sorted(places), np.int64)
    assert token_alignment.unpack_bitmap(token_alignment.pack_bitmap(places)).tolist() == places.tolist()


def test_alignment_matches_plain_counting(spark, libraries):
    rng = random.Random(3)
    texts = [None, "", " ", "a ▁ b", "the " * 30_000, "x" * 20_000] + ["".join(rng.choices(SIGNS, k=rng.randint(1, 40))) for _ in range(900)]
    texts += texts[-5:]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, a int").repartition(3)
    found = token_alignment.align_tokens(docs, BYTES, PIECES)
    groups = [plain_groups(libraries, t) for t in texts]
    counts = Counter((a[-1], b[-1]) for doc in groups for a, b in doc)
    top = defaultdict(int)
    for (_, b), n in counts.items():
        top[b] = max(top[b], n)
    rows = found.collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for row in rows:
        mine = groups[row.doc_id]
        links = [(counts[a[-1], b[-1]], top[b[-1]]) for a, b in mine]
        assert row.groups == written(mine)
        assert row.groups_sha256 == (hashlib.sha256(row.groups.encode()).hexdigest() if mine else "")
        assert tuple(row)[1:7] == (
            sum(len(a) for a, _ in mine), sum(len(b) for _, b in mine), len(mine), len(mine),
            sum(n == best for n, best in links), sum(n for n, _ in links),
        )


def test_pair_counts_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "the the the"), (2, "the")], "doc_id int, text string")
    counts = token_alignment.pair_counts(token_alignment.aligned_segments(docs, BYTES, PIECES)).collect()
    assert [(r.n_docs, r.n_links) for r in counts] == [(2, 4)]
    assert token_alignment.align_tokens(docs.limit(0), BYTES, PIECES).count() == 0
