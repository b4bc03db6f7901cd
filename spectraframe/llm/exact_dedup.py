"""Exact deduplication of texts against an index of known repeated texts.

Texts are equal when they are identical after deleting ASCII white space.  Each
text is reduced to the SHA-256 digest of that form.  Of equal texts the longest
original stays; ties go to the smallest id, then to the first row.

The index holds the distinct digests of a history in shards.  Each shard is a
minimal perfect hash: n digests own the slots 0 to n-1, and the function itself
takes a few bits per digest.  A slot stores the full digest and the locator of the
text that stays, so a lookup is one probe followed by a comparison of all bytes.
Digests that the history does not know form groups of their own.

Only distinct digests are looked up, and rows meet their verdict in an ordinary
join on the digest, which Spark splits when one text is very frequent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spectraframe.plans.workspace import materialize_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
SHARD_DIGESTS = 50_000  # digests per shard, about 3 MB, and digests that are looked up in it at once

GROUPS = "digest binary, keep_row bigint, keep_id bigint, group_size bigint"
SHARDS = (
    "shard bigint, level_sizes array<bigint>, levels binary, digests binary, "
    "keep_rows array<bigint>, keep_ids array<bigint>, group_sizes array<bigint>"
)


class PerfectHash:
    """A minimal perfect hash over distinct digests, kept as levels of bits.

    On each level every remaining key claims one bit; keys that are alone on their
    bit stay there, the others move on to the next, smaller level.  A key's slot is
    the number of set bits before its own.
    """

    def __init__(self, sizes: list[int], packed: bytes):
        self.sizes = sizes
        self.bits = np.unpackbits(np.frombuffer(packed, np.uint8), count=sum(sizes)).astype(bool)
        self.rank = np.concatenate([[0], np.cumsum(self.bits)])

    @staticmethod
    def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = (keys[:, 0] ^ np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)) * (
            keys[:, 1] | np.uint64(1)
        )
        mixed ^= mixed >> np.uint64(32)
        mixed *= np.uint64(0xD6E8FEB86659FD93)
        return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, digests: np.ndarray) -> PerfectHash:
        """``digests`` is an (n, 32) array of distinct rows of bytes."""
        keys = np.ascontiguousarray(digests).view(np.uint64)
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            at = cls._positions(keys, len(sizes), size)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[at]]
        bits = np.concatenate(levels or [np.zeros(0, bool)])
        return cls(sizes, np.packbits(bits).tobytes())

    def packed(self) -> bytes:
        return np.packbits(self.bits).tobytes()

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 for some of those that the hash was not built from."""
        keys = np.ascontiguousarray(digests).view(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        left, start = np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes):
            at = self._positions(keys[left], level, size) + start
            hit = self.bits[at]
            found[left[hit]] = self.rank[at[hit]]
            left, start = left[~hit], start + size
        return found


@dataclass(frozen=True)
class HistoryIndex:
    """Shards of a minimal perfect hash over the digests of a history."""

    shards: DataFrame
    n_shards: int


def text_keys(docs: DataFrame, id: str = "doc_id", text: str = "text", carry: bool = False) -> DataFrame:
    """Digest and length of every whole text, stored once in the shared scratch folder.

    Returns ``row`` (a number of its own for every row, repeated ones too), ``id``,
    ``digest``, ``n_chars`` (code points of the original) and, with ``carry``, the input
    row as the struct ``document``.  A null text counts as empty.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    keys = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id).cast("bigint").alias("id"),
        F.unhex(F.sha2(F.translate(value, WHITE_SPACE, ""), 256)).alias("digest"),
        F.char_length(value).alias("n_chars"),
        *([F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")] if carry else []),
    )
    return materialize_table(keys, "text-keys")


def text_groups(keys: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, the row that stays and the number of rows."""
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("id").isNull(), "id", "row"))
    return (
        keys.groupBy("digest")
        .agg(best.alias("best"), F.count("*").alias("group_size"))
        .select("digest", F.col("best.row").alias("keep_row"), F.col("best.id").alias("keep_id"), "group_size")
    )


def _shard(n_shards: int):
    return F.pmod(F.xxhash64("digest"), F.lit(n_shards)).alias("shard")


def _digest_array(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, 32)


def build_index(groups: DataFrame) -> HistoryIndex:
    """Index distinct texts (from :func:`text_groups`) for lookups by digest."""
    n_shards = -(-groups.count() // SHARD_DIGESTS) or 1

    def build(group: pa.Table) -> pa.Table:
        digests = _digest_array(group["digest"])
        function = PerfectHash.build(digests)
        order = np.argsort(function.slots(digests))
        group = group.take(order)
        return pa.Table.from_pylist(
            [
                {
                    "shard": group["shard"][0].as_py(),
                    "level_sizes": function.sizes,
                    "levels": function.packed(),
                    "digests": digests[order].tobytes(),
                    "keep_rows": group["keep_row"].to_pylist(),
                    "keep_ids": group["keep_id"].to_pylist(),
                    "group_sizes": group["group_size"].to_pylist(),
                }
            ],
            schema=SHARD_SCHEMA,
        )

    shards = groups.select(_shard(n_shards), "*").groupBy("shard").applyInArrow(build, SHARDS)
    return HistoryIndex(materialize_table(shards, "text-index"), n_shards)


SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("level_sizes", pa.list_(pa.int64())),
        ("levels", pa.binary()),
        ("digests", pa.binary()),
        ("keep_rows", pa.list_(pa.int64())),
        ("keep_ids", pa.list_(pa.int64())),
        ("group_sizes", pa.list_(pa.int64())),
    ]
)


def look_up(groups: DataFrame, index: HistoryIndex) -> DataFrame:
    """Give each distinct text the verdict of the history, or its own where the history lacks it.

    ``groups`` comes from :func:`text_groups`, or holds distinct digests alone; then texts
    that the history lacks get nulls.  Returns the columns of :func:`text_groups` and
    ``known`` (whether the index holds the digest).
    Texts that meet the same shard are dealt into slices, each with its own copy of the
    shard, so a task holds few texts however many there are and however small the index is.
    """
    missing = [name for name in ("keep_row", "keep_id", "group_size") if name not in groups.columns]
    groups = groups.withColumns({name: F.lit(None).cast("bigint") for name in missing})
    slices = max(1, -(-groups.count() // (index.n_shards * SHARD_DIGESTS)))

    def probe(group: pa.Table, shard: pa.Table) -> pa.Table:
        group = group.select(["digest", "keep_row", "keep_id", "group_size"])
        known = np.zeros(len(group), bool)
        if len(group) and len(shard):
            digests, row = _digest_array(group["digest"]), shard.slice(0, 1)
            function = PerfectHash(row["level_sizes"][0].as_py(), row["levels"][0].as_py())
            stored = np.frombuffer(row["digests"][0].as_py(), np.uint8).reshape(-1, 32)
            slots = function.slots(digests)
            known = (slots >= 0) & (stored[slots] == digests).all(axis=1)
            for name, values in (("keep_row", "keep_rows"), ("keep_id", "keep_ids"), ("group_size", "group_sizes")):
                held = row[values].combine_chunks().flatten().take(pa.array(np.maximum(slots, 0)))
                own = group[name].combine_chunks()
                at = group.schema.get_field_index(name)
                group = group.set_column(at, name, pa.compute.if_else(pa.array(known), held, own))
        return group.append_column("known", pa.array(known))

    asked = groups.select(
        _shard(index.n_shards), F.pmod(F.xxhash64("digest", F.lit(0)), F.lit(slices)).alias("slice"), "*"
    )
    shards = index.shards.withColumn("slice", F.explode(F.expr(f"sequence(0L, {slices - 1}L)")))
    return (
        asked.groupBy("shard", "slice")
        .cogroup(shards.groupBy("shard", "slice"))
        .applyInArrow(probe, f"{GROUPS}, known boolean")
    )


def mark_copies(keys: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row of :func:`text_keys`.

    Only texts that occur more than once go into the index.  The digests of all rows are
    looked up: a known one takes its verdict from its slot, and a row whose text the index
    lacks is a group of one.  Exactly one row of each group is kept, also where whole rows
    repeat.  An empty table gives no rows.
    """
    index = build_index(materialize_table(text_groups(keys).where("group_size > 1"), "text-groups"))
    known = look_up(keys.select("digest").distinct(), index).where("known").drop("known")
    alone = F.col("group_size").isNull()
    return keys.join(known, "digest", "left").withColumns(
        {
            "keep_row": F.when(alone, F.col("row")).otherwise(F.col("keep_row")),
            "keep_id": F.when(alone, F.col("id")).otherwise(F.col("keep_id")),
            "group_size": F.when(alone, F.lit(1)).otherwise(F.col("group_size")),
            "kept": alone | (F.col("row") == F.col("keep_row")),
        }
    )


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without exact copies: one whole row of each group of equal texts, all columns."""
    return mark_copies(text_keys(docs, id, text, carry=True)).where("kept").select("document.*")
