"""Allowing and blocking URLs by a list of canonical URL beginnings.

A list entry is a host and a path, such as ``example.com`` and ``/news/``.  It fits
its host and all subdomains when the URL's path starts with the entry's.  Of the
entries that fit, the longest decides.

Every URL is expanded into the entries that could fit it.  A blocked Bloom filter of
the list, of fixed size whatever the list's length, drops nearly all of those that are
not listed; only the rest takes part in the exact join with the list, which removes
the filter's false positives.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# A block is one 64-bit word in which an entry sets BITS bits: 1 MB for the whole filter, which
# keeps false positives near 1% up to about half a million entries.
BLOCKS = 131_072
BITS = 4


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _mask(key_hash: Column) -> Column:
    """The bits that an entry sets in its block."""
    bits = [F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key_hash, {6 * i + 20}) & 63 as int))") for i in range(BITS)]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    return mask


def bloom_filter(keys: DataFrame) -> np.ndarray:
    """The filter's blocks for the column ``key``; at most ``BLOCKS`` words reach the driver."""
    hashed = keys.select(F.xxhash64("key").alias("key_hash"))
    rows = (
        hashed.groupBy(F.pmod("key_hash", F.lit(BLOCKS)).alias("block")).agg(F.bit_or(_mask(F.col("key_hash"))).alias("bits")).collect()
    )
    blocks = np.zeros(BLOCKS, np.int64)
    for block, bits in rows:
        blocks[block] = bits
    return blocks


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has ``host``, ``path`` and ``verdict``.  Pages that no rule fits get a null
    rule and the verdict ``default``; so do null URLs and those without ``://``.  Among
    rules of equal length the longer host decides, and ``block`` before any other verdict.
    Input columns of the four names are replaced; repeated rows stay.
    """
    listed = rules.select(
        F.concat(F.translate("host", UPPER, LOWER), "path").alias("key"), F.length("host").alias("host_length"), F.col("verdict").alias("ruled")
    ).where("key is not null")
    lengths = [n for (n,) in rules.select(F.length("path")).where("path is not null").distinct().collect()]
    blocks = bloom_filter(listed)

    @F.arrow_udf("array<boolean>")
    def maybe_listed(hashes: pa.Array) -> pa.Array:
        flat = hashes.flatten().to_numpy().view(np.uint64)
        mask = np.zeros(len(flat), np.uint64)
        for i in range(BITS):
            mask |= np.uint64(1) << ((flat >> np.uint64(6 * i + 20)) & np.uint64(63))
        # The remainder of the signed hash, as the filter was built with.
        held = blocks.view(np.uint64)[flat.view(np.int64) % BLOCKS]
        starts = np.concatenate([[0], np.cumsum(pa.compute.list_value_length(hashes).to_numpy())]).astype(np.int32)
        return pa.ListArray.from_arrays(starts, pa.array((held & mask) == mask))

    labels = F.split(F.col("host"), r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in sorted(lengths)] or [F.lit(None).cast("string")])
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(F.array_compact(beginnings), lambda p: F.concat(s, p))))
    judged = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    # Equal hosts and paths share a verdict, so each pair is looked up once.
    asked = judged.select("host", "path").distinct().withColumn("keys", keys)
    asked = asked.withColumn("maybe", maybe_listed(F.transform("keys", lambda k: F.xxhash64(k))))
    hits = asked.select("host", "path", F.explode(F.arrays_zip("keys", "maybe")).alias("hit")).where("hit.maybe")
    best = F.max(F.struct(F.length("key"), "host_length", F.col("ruled") == "block", "key", "ruled"))
    found = (
        hits.select("host", "path", F.col("hit.keys").alias("key"))
        .join(listed, "key")
        .groupBy("host", "path")
        .agg(best.alias("best"))
        .select("host", "path", F.col("best.key").alias("rule"), F.col("best.ruled").alias("verdict"))
    )
    kept = judged.drop("rule", "verdict")
    return kept.join(found, ["host", "path"], "left").select(
        *[F.col(f"`{c}`") for c in kept.columns], "rule", F.coalesce("verdict", F.lit(default)).alias("verdict")
    )
