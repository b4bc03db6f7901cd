"""Which tokens of two tokenizers stand for each other, over a whole corpus.

Both tokenizers encode each text.  Where a token of either ends at the same byte, the
text is cut: the tokens between two cuts are a group, and the two that end there are
linked.  How often two ids are linked in all texts tells how well they match.

These counts come from inverted bitmaps.  For each segment of documents and each pair of
ids there is one compressed bitmap of the documents that link the pair, and further
planes hold the binary digits of how many more links than one each has.  Counting bits
gives a pair's documents and links; the same bitmaps then carry the pair's count back to
the documents, so that each learns how usual its own links are.

A bitmap of few documents is a list of their 16-bit numbers, one of many has a bit for
each document of the segment.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spectraframe.llm.byte_tokens import ByteTokenizer
from spectraframe.plans.joins import join_side
from spectraframe.plans.workspace import materialize_table

SEGMENT_DOCS = 8_192
SEGMENT_LINKS = 4_000_000
FULL_BITMAP = SEGMENT_DOCS // 8  # bytes of a bitmap with a bit for each document
SPACE = "▁"

SEGMENTS = (
    "segment bigint, place int, doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string, "
    "groups_sha256 string, a int, b int, planes array<binary>"
)


class Aligner:
    """Aligns a byte-level tokenizer (A) with a SentencePiece model (B)."""

    def __init__(self, definition: str, model: bytes):
        self.a = ByteTokenizer(definition, special=False)
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.b_bytes = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
            for i, piece in enumerate(pieces)
        ]
        self.a_sizes, self.b_sizes = (np.array([*map(len, x)], np.int64) for x in (self.a.bytes, self.b_bytes))
        # Ids as text with what may follow them: within a group a comma, after it a bar (A) or a semicolon (B).
        self.signed = [f"{i}{sign}" for i in range(len(self.a.bytes)) for sign in ",|"]
        self.signed += [f"{i}{sign}" for i in range(len(pieces)) for sign in ",;"]

    def align(self, text: str) -> tuple[np.ndarray, str, int, int]:
        """The linked pairs as 64-bit codes, the groups as text, and the numbers of tokens.

        There are none where the tokens do not give back the text.
        """
        data = f" {text}".encode()
        a = self.a.encode(f" {text}").astype(np.int64)
        b = self.b.encode(text)
        if not text or any(
            b"".join(map(known.__getitem__, ids)) != data for known, ids in ((self.a.bytes, a.tolist()), (self.b_bytes, b))
        ):
            return np.zeros(0, np.int64), "", 0, 0
        b = np.array(b, np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends = np.zeros((2, len(data) + 1), bool)
        ends[0, a_ends] = ends[1, b_ends] = True
        a_last, b_last = ends[1, a_ends], ends[0, b_ends]
        # Write the tokens group by group, those of A before those of B.
        group = np.concatenate([2 * (np.cumsum(a_last) - a_last), 2 * (np.cumsum(b_last) - b_last) + 1])
        signs = np.concatenate([2 * a + a_last, 2 * (len(self.a.bytes) + b) + b_last])[np.argsort(group, kind="stable")]
        groups = "".join(map(self.signed.__getitem__, signs.tolist()))[:-1]
        return (a[a_last] << 32) | b[b_last], groups, len(a), len(b)


@functools.lru_cache(maxsize=2)
def _aligner(definition: str, model: bytes) -> Aligner:
    return Aligner(definition, model)


def pack_bitmap(places: np.ndarray) -> bytes:
    """The compressed bitmap of sorted document places within a segment."""
    if 2 * len(places) < FULL_BITMAP:
        return places.astype("<u2").tobytes()
    bits = np.zeros(SEGMENT_DOCS, np.uint8)
    bits[places] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def unpack_bitmap(bitmap: bytes) -> np.ndarray:
    if len(bitmap) < FULL_BITMAP:
        return np.frombuffer(bitmap, "<u2").astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little"))


def _count_bits(bitmap: Column) -> Column:
    return F.when(F.octet_length(bitmap) < FULL_BITMAP, F.octet_length(bitmap).cast("bigint") / 2).otherwise(
        F.bitmap_count(bitmap)
    ).cast("bigint")


class _Segment:
    """Links of up to ``SEGMENT_DOCS`` documents, merged into one set of bitmaps for each pair."""

    def __init__(self):
        self.docs, self.links, self.n_links = [], [], 0

    def add(self, doc: dict, pairs: np.ndarray) -> None:
        codes, counts = np.unique(pairs, return_counts=True)
        self.links.append((codes, counts, np.full(len(codes), len(self.docs))))
        self.docs.append(doc)
        self.n_links += len(codes)

    def is_full(self) -> bool:
        return len(self.docs) == SEGMENT_DOCS or self.n_links >= SEGMENT_LINKS

    def rows(self, segment: int) -> Iterator[list[dict]]:
        for first in range(0, len(self.docs), 2_000):
            part = self.docs[first : first + 2_000]
            yield [{"segment": segment, "place": first + i, **doc} for i, doc in enumerate(part)]
        codes, counts, places = (np.concatenate(x) for x in zip(*self.links))
        order = np.argsort(codes, kind="stable")
        codes, more, places = codes[order], counts[order] - 1, places[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])) if len(codes) else codes
        ends, rows = np.append(starts[1:], len(codes)), []
        most = np.maximum.reduceat(more, starts) if len(codes) else codes
        for start, end, top in zip(starts.tolist(), ends.tolist(), most.tolist()):
            mine, digits = places[start:end], more[start:end]
            planes = [mine] + [mine[(digits >> k) & 1 == 1] for k in range(top.bit_length())]
            code = int(codes[start])
            rows.append({"segment": segment, "a": code >> 32, "b": code & 0xFFFFFFFF, "planes": [pack_bitmap(p) for p in planes]})
            if len(rows) == 10_000:
                yield rows
                rows = []
        yield rows


def aligned_segments(
    docs: DataFrame, tokenizer_path: str, model_path: str, id: str = "doc_id", text: str = "text", keep_groups: bool = False
) -> DataFrame:
    """Store the documents' alignments: rows of documents (``place`` set) and of bitmaps (``a`` and ``b`` set).

    ``keep_groups`` keeps each document's groups as text besides their digest.
    """
    with open(tokenizer_path, encoding="utf-8") as tokenizer, open(model_path, "rb") as model:
        definition, proto = tokenizer.read(), model.read()
    schema = pa.schema(
        [("segment", pa.int64()), ("place", pa.int32()), ("doc_id", pa.int64())]
        + [(name, pa.int64()) for name in ("n_a", "n_b", "n_groups")]
        + [("groups", pa.string()), ("groups_sha256", pa.string())]
        + [("a", pa.int32()), ("b", pa.int32()), ("planes", pa.list_(pa.binary()))]
    )

    def align(batches):
        aligner, segment = _aligner(definition, proto), _Segment()
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, value in zip(batch[0].to_pylist(), batch[1]):
                pairs, groups, n_a, n_b = aligner.align(value.as_py() or "")
                doc = {"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": len(pairs)}
                doc["groups"] = groups if keep_groups else None
                doc["groups_sha256"] = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
                segment.add(doc, pairs)
                if segment.is_full():
                    for rows in segment.rows(number):
                        yield pa.RecordBatch.from_pylist(rows, schema)
                    number, segment = number + 1, _Segment()
        if segment.docs:
            for rows in segment.rows(number):
                yield pa.RecordBatch.from_pylist(rows, schema)

    columns = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    return materialize_table(columns.mapInArrow(align, SEGMENTS), "aligned-segments")


def pair_counts(segments: DataFrame) -> DataFrame:
    """For each linked pair of ids (``a``, ``b``): ``n_docs`` and ``n_links`` in the whole corpus."""
    # The first plane counts each document once, plane k a further 2 ** (k - 1) links.
    bits = F.transform("planes", lambda plane, k: _count_bits(plane) * F.pow(F.lit(2), F.greatest(k - 1, F.lit(0))).cast("bigint"))
    return (
        segments.where("place is null")
        .select("a", "b", bits.alias("bits"))
        .select("a", "b", F.col("bits")[0].alias("n_docs"), F.aggregate("bits", F.lit(0).cast("bigint"), lambda x, y: x + y).alias("n_links"))
        .groupBy("a", "b")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n_links").alias("n_links"))
    )


def _score_places(table: pa.Table) -> pa.Table:
    """Each document's sum of its links' counts and its links that are the best of their id, for one segment."""
    sums, best = np.zeros(SEGMENT_DOCS, np.int64), np.zeros(SEGMENT_DOCS, np.int64)
    for batch in table.to_batches():
        planes = batch["planes"]
        owner = np.repeat(np.arange(len(planes)), planes.value_lengths().to_numpy(zero_copy_only=False))
        first = np.append(True, owner[1:] != owner[:-1])
        at = np.arange(len(owner))
        digit = at - np.maximum.accumulate(np.where(first, at, 0))
        weight = np.where(digit > 0, 1 << np.maximum(digit - 1, 0), 1)
        count, is_best = (batch[x].to_numpy(zero_copy_only=False)[owner] for x in ("n_links", "is_best"))
        bitmaps = [unpack_bitmap(bitmap) for bitmap in planes.flatten().to_pylist()]
        sizes = np.array([len(places) for places in bitmaps], np.int64)
        places = np.concatenate(bitmaps)
        np.add.at(sums, places, np.repeat(weight * count, sizes))
        np.add.at(best, places, np.repeat(weight * is_best, sizes))
    found = np.flatnonzero(sums)
    segment = np.full(len(found), table["segment"][0].as_py())
    return pa.table({"segment": segment, "place": found.astype(np.int32), "n_best": best[found], "count_sum": sums[found]})


def score_documents(segments: DataFrame, counts: DataFrame) -> DataFrame:
    """Every document of ``segments`` with how usual its links are by ``counts`` (of :func:`pair_counts`).

    ``n_best`` counts the links whose pair is linked as often as any pair of the same
    ``b`` id; ``count_sum`` adds up the pairs' counts over all links.
    """
    counts = materialize_table(counts, "pair-counts")
    top = counts.groupBy("b").agg(F.max("n_links").alias("top"))
    rated = join_side(counts, top, ["b"]).select("a", "b", "n_links", (F.col("n_links") == F.col("top")).alias("is_best"))
    bitmaps = join_side(segments.where("place is null").select("segment", "a", "b", "planes"), rated, ["a", "b"], null_safe=False)
    scores = (
        bitmaps.select("segment", "planes", "n_links", "is_best")
        .groupBy("segment")
        .applyInArrow(_score_places, "segment bigint, place int, n_best bigint, count_sum bigint")
    )
    return segments.where("place is not null").join(scores, ["segment", "place"], "left").select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("n_groups").alias("n_links"),
        F.coalesce("n_best", F.lit(0)).alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups",
        "groups_sha256",
    )


def align_tokens(
    docs: DataFrame, tokenizer_path: str, model_path: str, id: str = "doc_id", text: str = "text", keep_groups: bool = True
) -> DataFrame:
    """Align both tokenizers' tokens in each whole text and rate the links by the whole corpus.

    One row per input row, repeated rows included: the id as ``doc_id``, the numbers of
    tokens (``n_a``, ``n_b``), groups and links, ``n_best`` and ``count_sum`` as in
    :func:`score_documents`, ``groups`` as text (``a1,a2|b1;a3|b2``) and its digest.
    Null and empty texts, and texts that the tokens do not give back byte for byte, have
    no tokens and zeros.  Other input columns are not returned.
    """
    segments = aligned_segments(docs, tokenizer_path, model_path, id, text, keep_groups)
    return score_documents(segments, pair_counts(segments))
