"""Tokenization, page rendering, URL rules and chat formatting on small made-up inputs."""

from __future__ import annotations

import itertools
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from spectraframe.llm import chat_format, id_coder, pieces, token_files, url_filter
from spectraframe.llm.html_text import extract_text, render_html

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
# Made up for the test: odd spacing, control characters, emoji, scripts and long runs.
TEXTS = ["", None, " ", "  two  spaces ", "a\n\n b\tc\r\n", "</s> <unk> ▁▁x", "日本語のテキスト", "🙂👩‍👧\x00é", "a" * 3_000,
         "word " * 20_000, "It's the THE; don't 123 4567", "<|endoftext|> end"]


@pytest.fixture(scope="module")
def encoder():
    with open(MODEL, "rb") as file:
        return pieces.PieceEncoder(file.read())


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aehintorsTE .,\n\t▁é日🙂"), max_size=60))
def test_piece_ids_equal_the_library(encoder, text):
    assert encoder.encode(text).tolist() == encoder.library.encode(text)


def test_a_word_is_encoded_once_and_then_forgotten(encoder):
    """Texts share the ids of their common words; a later call keeps nothing of them."""
    met, library = [], encoder.plain

    class Counting:
        def encode(self, words, **options):
            met.append(sorted(words))
            return library.encode(words, **options)

    encoder.plain = Counting()
    try:
        texts = ["one two", "two one two"]
        for _ in range(2):
            assert [x.tolist() for x in encoder.encode_all(texts)] == encoder.library.encode(texts)
    finally:
        encoder.plain = library
    assert met == [["▁one", "▁two"]] * 2


def test_pieces_round_trip(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id int, text string, token_ids int")
    for row in pieces.decode_pieces(pieces.encode_pieces(docs, MODEL), MODEL).collect():
        ids = library.encode(row.text or "") + [library.eos_id()]
        assert row.token_ids == ids and row.decoded_text == library.decode(ids)


@settings(max_examples=40, deadline=None)
@given(st.lists(st.integers(0, 2**17 - 1) | st.integers(0, 3), max_size=400), st.integers(1, 60))
def test_coded_ids_round_trip(ids, repeats):
    ids = np.array(ids * repeats, np.int64)
    blocks, checksums = id_coder.encode_ids(ids, 17)
    assert id_coder.decode_ids(blocks, checksums, len(ids), 17).tolist() == ids.tolist()


def test_frequent_ids_take_few_bits():
    """Sixteen ids of one range in random order hold four bits each."""
    ids = 4_096 + np.random.default_rng(7).integers(0, 16, 40_000) * 97
    blocks, checksums = id_coder.encode_ids(ids, 16)
    assert id_coder.decode_ids(blocks, checksums, len(ids), 16).tolist() == ids.tolist()
    assert sum(map(len, blocks)) * 8 / len(ids) < 6


def test_damaged_block_is_reported():
    ids = np.arange(id_coder.BLOCK_IDS + 20_000) % 977
    blocks, checksums = id_coder.encode_ids(ids, 16)
    blocks[1] = bytes([blocks[1][0] ^ 1]) + blocks[1][1:]
    with pytest.raises(ValueError, match="block 1"):
        id_coder.decode_ids(blocks, checksums, len(ids), 16)


def test_token_files_hold_every_document_in_order(spark, tmp_path):
    path = os.path.join(FOLDER, "byte_bpe_50k.json")
    library, rows = Tokenizer.from_file(path), [(100 - i, t, i) for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, part int").repartition(5)
    token_files.write_token_files(docs, str(tmp_path / "ids"), path, end_id=2)
    found = {r.doc_id: (r.start, r.n_tokens, zlib.crc32(r.ids)) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert found[doc_id] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_rendering():
    page = """<!DOCTYPE html><html><head><title>no</title><style>p{}</style></head><body>
      <h1>Head</h1><p>One <b>bold</b>
      word<br>next<p>Two &amp; more<div style="display:none">hidden<p>too</div><ul><li>a<li>b<ol><li>c</ol></ul>
      <table><tr><th>k<th>value<tr><td>long key<td>1</table><pre>  x
    y</pre><script>var a = "</p>";</script><p hidden>no</p>end"""
    assert render_html(page) == (
        "Head\n\nOne bold word\nnext\n\nTwo & more\n\n- a\n- b\n  1. c\n\n"
        "k         value\nlong key  1\n\n  x\n    y\n\nend"
    )


def test_text_after_an_open_head_is_shown():
    assert render_html("<head><title>T</title><p>text") == "text"
    assert render_html("<html><head><meta charset=x>\n<style>p{}</style>\n plain <b>bold</b>") == "plain bold"
    assert render_html("<head><template><p>no</template><script>no</script><img alt=image>") == "image"


def test_rows_outside_a_table_keep_their_cells():
    assert render_html("<div>a<tr><td>b<td>c</tr>d</div>") == "a\nb  c\nd"


def test_cells_that_span_columns_and_rows():
    page = "<table><tr><th colspan=2>name<th>age<tr><td rowspan=2>a<td>b<td>1<tr><td>cc<td>2</table>"
    assert render_html(page) == "name      age\na     b   1\n      cc  2"
    assert render_html("<table><tr><td colspan=0>x<td colspan=z rowspan=999999999999>y</table>") == "x  y"


def test_padding_is_bounded_and_text_is_kept():
    wide = "<table>" + "<tr><td>a<td>b" * 2_000 + f"<tr><td>{'x' * 20_000}<td>c</table>"
    text = render_html(wide)
    assert len(text) < 2 * len(wide) and text.endswith("x  c") and text.startswith("a")
    tall = "<table><tr>" + "<td>a" * 100 + "<td>" + "b<br>" * 10_000 + "</table>"
    text = render_html(tall)
    assert len(text) < 2 * len(tall) and text.count("b") == 10_000 and text.count("a") == 100


def test_text_in_drawings_is_shown():
    assert render_html("<svg><title>no</title><defs><text>no</text></defs><text>shown</text></svg>") == "shown"


def test_broken_and_empty_pages(spark):
    pages = ["", None, "<", "</p></div>x", "<table><td>cell", "<li>item", "<p" * 50, "<div>" * 5_000 + "deep", "&#x; &bogus; a<b"]
    rows = extract_text(spark.createDataFrame([(p, 1) for p in pages], "html string, text int")).collect()
    assert [r.text for r in rows][:6] == ["", "", "<", "x", "cell", "- item"]
    assert rows[7].text == "deep"


RULES = [("net", "/", "block"), ("a.net", "/en/", "allow"), ("B.com", "/x", "block"), ("c.org", "", "allow"), ("b.com", "/x", "allow")]


def judged(url):
    match = re.match(r"(?s)^.*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (match[1].lower(), match[2]) if match else ("", "")
    fits = [
        (len(h + p), len(h), v == "block", h.lower() + p, v)
        for h, p, v in RULES
        if (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)
    ]
    return (host, path, *(max(fits)[3:] if fits else (None, "allow")))


def test_url_rules_match_brute_force(spark):
    hosts = ["x.a.net", "A.NET", "net", "anet", "b.com", "www.b.com", "c.org", "d.c.org", "", "a.net:80", "..net", "cc.org"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/1", "/EN/", "/xyz?q=/en/", "#/en/")]
    urls += [None, "", "no scheme/en/", "://", "a://b://net/", "http://a.net/en/", "http://a.net/en/"]
    pages = spark.createDataFrame([(u, 1, 2) for u in urls], "url string, rule int, key int")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert sorted(((r.url, r.host, r.path, r.rule, r.verdict) for r in found), key=str) == sorted(
        ((u, *judged(u)) for u in urls), key=str
    )
    assert {r.verdict for r in url_filter.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_speakers_are_recovered(spark):
    # Chat turns made up for the test.
    turns = [
        (1, 0, "user", "What is it?"), (1, 1, None, "It is a long answer. " * 20), (1, 2, "Human", "Why?"),
        (1, 3, "assistant", "Because.\nIt is so."), (2, 0, None, "User: hello?\nAssistant: Hi.\nHow are you\nUser: Good"),
        (3, None, None, None), (None, 5, "system", ""),
    ]
    rows = chat_format.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    one = sorted((r.turn, r.role) for r in rows if r.conv_id == 1)
    assert one == [(0, "user"), (1, "assistant"), (2, "user"), (3, "assistant")]
    two = sorted((r.piece, r.role, r.text) for r in rows if r.conv_id == 2)
    assert two == [(0, "user", "hello?"), (1, "assistant", "Hi.\nHow are you"), (2, "user", "Good")]
    assert len(rows) == 9


def test_long_conversations_keep_every_turn(spark):
    turns = [(1, i, ("user", "assistant")[i % 2] if i % 7 else None, f"text {i}") for i in range(1_700)]
    rows = chat_format.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    assert sorted((r.turn, r.role, r.text) for r in rows) == [(i, ("user", "assistant")[i % 2], f"text {i}") for i in range(1_700)]


def test_rows_that_share_a_turn_are_read_in_several_tasks(spark):
    # Chat turns made up for the test: no conversation id, and few or no turn numbers.
    turns = [(None, (None, 0, 1)[i % 3], "user", f"text {i}") for i in range(4_000)]
    table = spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = chat_format.format_chats(table).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(((r.conv_id, r.turn, r.role, r.text) for r in rows), key=str) == sorted(turns, key=str)
    assert len({r.task for r in rows}) > 2


def test_no_word_of_a_chat_is_lost(spark):
    # Chat turns made up for the test: answers that hold words like speaker marks, and rows of several turns.
    answer = "The car:\nModel: Ford T\nSystem: four strokes\nfast"
    turns = [
        (1, 0, "user", "Which car?"), (1, 1, "assistant", answer), (1, 2, "user", "User: me"),
        (2, 0, None, "Human: hi\n\nAI:  hello \n bye"), (2, 1, "", "<|user|> ok\n[assistant] yes"), (3, 0, "user", "a\n<|assistant|>b"),
        (4, 0, None, None), (5, 0, "user", "x " * 200_000),
    ]
    rows = chat_format.format_chats(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    for conv, turn, _, text in turns:
        mine = sorted((r.piece, r.mark + r.text) for r in rows if (r.conv_id, r.turn) == (conv, turn))
        assert "\n".join(x for _, x in mine) == (text or "")
    assert [(r.role, r.text) for r in rows if (r.conv_id, r.turn) == (1, 1)] == [("assistant", answer)]
    assert sorted((r.piece, r.role) for r in rows if (r.conv_id, r.turn) == (3, 0)) == [(0, "user"), (1, "assistant")]
    empty = spark.createDataFrame([], "conv_id int, turn int, role string, text string")
    assert chat_format.format_chats(empty).count() == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.sampled_from(["user: a", "b?", "Model: c", "", "long " * 80]), min_size=1, max_size=5), st.sampled_from([None, "user", "assistant"]))
def test_states_are_the_most_probable_ones(texts, role):
    """Viterbi against trying all sequences of states."""
    kinds = np.log(np.random.default_rng(2).dirichlet(np.ones(chat_format.LINE_KINDS), 3))
    lines, moves = chat_format._lines(role, "\n".join(texts)), chat_format._transitions()

    def score(states):
        total = np.log([*chat_format.FIRST_SPEAKER, 1e-12, 1e-12, 1e-12])[states[0]] + sum(moves[a, b] for a, b in zip(states, states[1:]))
        for line, state in zip(lines, states):
            mark = (0 if state == line.named else -line.trust) if line.named >= 0 else (-1.0 if state < 3 else 0.0)
            total += kinds[state % 3, line.kind] + mark + ((-0.2, -3.0) if line.starts_row else (-4.0, -0.1))[state >= 3]
        return total

    best = max(map(score, itertools.product(range(6), repeat=len(lines))))
    assert np.isclose(score(chat_format._states(lines, kinds)), best)
