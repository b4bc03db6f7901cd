"""Nearest neighbours by cosine similarity with multi-index hashing.

Vectors become binary codes: the signs of their coordinates after several learnt
rotations.  A code is split into substrings of eight bits, and each substring is
indexed on its own: for every value and radius the index knows the rows whose
substring lies within that radius, as a bitmap.  If two codes differ in at most r of
their bits, then at least one substring differs in at most r / substrings of its own,
so the union of one bitmap per substring holds every code within radius r.  Those
codes are filtered by their full distance and ranked by the original vectors.

The radius follows the data.  The share of differing bits estimates the angle between
two vectors, so the k-th best similarity found so far tells how far codes of better
neighbours can lie; the search widens until its radius covers that.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

ROTATIONS = 4  # each gives as many bits as the vectors have dimensions
TRAINING_ROWS = 5_000  # vectors that the rotations are learnt from, at most
SHARD_ROWS = 8_192  # vectors in one index shard
QUERY_BLOCK = 4_096  # queries that meet a shard in one task, on average
CERTAINTY = 2.0  # standard deviations by which the radius exceeds the expected distance

_near = np.array([[bin(a ^ b).count("1") for b in range(256)] for a in range(256)], np.uint8)


def learn_rotations(sample: np.ndarray, rotations: int = ROTATIONS, rounds: int = 15, seed: int = 0) -> np.ndarray:
    """Orthogonal rotations (dimensions x bits) that bring vectors close to the corners of a cube.

    Starts from random rotations and alternates between the nearest corners and the
    best rotation onto them.
    """
    dims = sample.shape[1]
    random = np.random.default_rng(seed)
    learnt = []
    for _ in range(rotations):
        rotation = np.linalg.qr(random.normal(size=(dims, dims)))[0]
        for _ in range(rounds if len(sample) > dims else 0):
            left, _, right = np.linalg.svd(sample.T @ np.sign(sample @ rotation))
            rotation = left @ right
        learnt.append(rotation)
    return np.concatenate(learnt, axis=1)


def encode(vectors: np.ndarray, rotations: np.ndarray) -> np.ndarray:
    """Binary codes as rows of bytes; each byte is one indexed substring."""
    return np.packbits(vectors @ rotations > 0, axis=1)


class CodeIndex:
    """The codes of one shard, indexed by substring."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.substrings = codes, codes.shape[1]
        # balls[r][s, v]: bitmap of the rows whose substring s is within r bits of v.
        exact = np.zeros((self.substrings, 256, -(-len(codes) // 8)), np.uint8)
        for s in range(self.substrings):
            for value in np.unique(codes[:, s]):
                exact[s, value] = np.packbits(codes[:, s] == value)
        self.balls = [exact]

    def _ball(self, radius: int) -> np.ndarray:
        while len(self.balls) <= radius:
            last = self.balls[-1]
            wider = last.copy()
            for bit in range(8):
                wider |= last[:, np.arange(256) ^ (1 << bit)]
            self.balls.append(wider)
        return self.balls[radius]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """All rows whose code differs from ``code`` in at most ``radius`` bits."""
        ball = self._ball(min(8, radius // self.substrings))
        bitmap = np.bitwise_or.reduce(ball[np.arange(self.substrings), code], axis=0)
        rows = np.flatnonzero(np.unpackbits(bitmap, count=len(self.codes)))
        return rows[_near[self.codes[rows], code].sum(axis=1) <= radius]


def _similarity(vectors: np.ndarray, norms: np.ndarray, query: np.ndarray) -> np.ndarray:
    return (vectors * query).sum(axis=1) / (norms * np.sqrt((query * query).sum()))


def search_shard(
    ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, rotations: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest rows of one shard for each query, itself left out: query ids, ids, similarities."""
    bits = rotations.shape[1]
    index, codes = CodeIndex(encode(vectors, rotations)), encode(queries, rotations)
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    result = []
    for query_id, query, code in zip(query_ids, queries, codes):
        radius, need = -1, bits // 4
        while need > radius:
            radius = need
            rows = index.within(code, radius)
            rows = rows[ids[rows] != query_id]
            scores = _similarity(vectors[rows], norms[rows], query)
            if len(rows) < k:
                need = min(bits, radius + bits // 8)
                continue
            worst = np.partition(scores, len(scores) - k)[len(scores) - k]
            differ = np.arccos(np.clip(worst, -1, 1)) / np.pi
            need = min(bits, int(np.ceil(bits * differ + CERTAINTY * np.sqrt(bits * differ * (1 - differ)))))
        best = np.lexsort((ids[rows], -scores))[:k]
        result.append((np.full(len(best), query_id), ids[rows[best]], scores[best]))
    return tuple(np.concatenate(x) for x in zip(*result)) if result else (ids[:0], ids[:0], norms[:0])


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(vectors), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` most similar ``vectors`` for each of the ``queries``, both with ``id`` and ``vector``.

    Returns ``query_id``, ``rank`` (from 1), ``id`` and ``score``, the cosine similarity of
    the original vectors in double precision; ties go to the smaller id.  A query never
    finds its own id.  Vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do those whose length is not the most common one.
    Of equal vectors only the k + 1 smallest ids can be among the nearest, so only these
    are searched.
    """
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))

    def usable(rows: DataFrame) -> DataFrame:
        named = rows.select(F.col(id).cast("bigint").alias("id"), F.col(vector).alias("vector")).where("id is not null")
        # Null and NaN components make the sum null or NaN, and Spark orders NaN after infinity.
        return named.where((square > 0) & (square < float("inf")))

    everything = usable(vectors)
    lengths = everything.groupBy(F.size("vector").alias("dims")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), "dims").first()
    dims, count = lengths or (1, 0)
    everything = everything.where(F.size("vector") == dims)
    sample = everything.orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS).select("vector").toArrow()["vector"]
    training = _matrix(sample) if len(sample) else np.zeros((0, dims))
    rotations = learn_rotations(training / np.sqrt((training**2).sum(axis=1, keepdims=True)))

    copies = Window.partitionBy("vector").orderBy("id")
    searched = everything.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    shards = max(1, -(-count // SHARD_ROWS))
    asked = usable(queries).where(F.size("vector") == dims).distinct()
    blocks = max(1, -(-asked.count() // QUERY_BLOCK))
    # Every shard meets every block of queries, each pair in a group of its own.
    stored = searched.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)))
    stored = stored.withColumn("block", F.explode(F.expr(f"sequence(0L, {blocks - 1}L)")))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id", "vector"), F.lit(blocks)))
    asked = asked.withColumn("shard", F.explode(F.expr(f"sequence(0L, {shards - 1}L)")))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        found = ([], [], [])
        if len(left) and len(right):
            ids, query_ids = left["id"].to_numpy(), right["id"].to_numpy()
            found = search_shard(ids, _matrix(left["vector"]), query_ids, _matrix(right["vector"]), rotations, k)
        columns = [np.asarray(x, kind) for x, kind in zip(found, (np.int64, np.int64, np.float64))]
        return pa.table(dict(zip(("query_id", "id", "score"), columns)))

    pairs = stored.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block"))
    found = pairs.applyInArrow(search, "query_id bigint, id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
