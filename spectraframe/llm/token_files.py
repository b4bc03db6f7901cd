"""Token-id files: documents tokenized, coded in blocks and stored in the order of their ids.

A token file set is a Parquet folder whose rows are segments.  A segment holds the ids
of consecutive documents as blocks of :mod:`spectraframe.llm.id_coder` (``blocks``, each
with a checksum), and the ``doc_ids`` and ``n_tokens`` to cut them apart.  ``part`` and
``segment`` give the order.  Parquet's writer brings atomic commits, so a repeated or
lost task leaves no stray blocks, and the files can lie in any store that Spark reaches.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from spectraframe.llm.byte_tokens import ByteTokenizer
from spectraframe.llm.id_coder import BLOCK_IDS, decode_ids, encode_ids

SEGMENT_IDS = 2 * BLOCK_IDS

SEGMENTS = (
    "part int, segment int, id_bits int, doc_ids array<bigint>, n_tokens array<bigint>, "
    "n_ids bigint, blocks array<binary>, checksums array<bigint>"
)


@functools.lru_cache(maxsize=2)
def _tokenizer(definition: str) -> ByteTokenizer:
    return ByteTokenizer(definition)


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id: str = "doc_id", text: str = "text"
) -> None:
    """Tokenize each whole text, close it with ``end_id`` and store all ids in ascending order of ``id``.

    A null or empty text is stored as the end id alone.  A null id comes first; rows
    that share an id are all stored, in any order among themselves.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()
    id_bits = int(max(end_id, Tokenizer.from_str(definition).get_vocab_size() - 1)).bit_length()

    def segment(number: int, doc_ids: list, parts: list[np.ndarray]) -> dict:
        ids = np.concatenate(parts)
        blocks, checksums = encode_ids(ids, id_bits)
        return {
            "part": TaskContext.get().partitionId(),
            "segment": number,
            "id_bits": id_bits,
            "doc_ids": doc_ids,
            "n_tokens": [len(part) for part in parts],
            "n_ids": len(ids),
            "blocks": blocks,
            "checksums": checksums,
        }

    def segments(batches):
        tokenizer, end = _tokenizer(definition), np.array([end_id], np.uint32)
        number, size, doc_ids, parts = 0, 0, [], []
        for batch in batches:
            for doc_id, value in zip(batch["id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                parts.append(np.concatenate([tokenizer.encode(value.as_py() or ""), end]))
                size += len(parts[-1])
                if size >= SEGMENT_IDS:
                    yield pa.RecordBatch.from_pylist([segment(number, doc_ids, parts)], SEGMENT_SCHEMA)
                    number, size, doc_ids, parts = number + 1, 0, [], []
        if parts:
            yield pa.RecordBatch.from_pylist([segment(number, doc_ids, parts)], SEGMENT_SCHEMA)

    ordered = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    ordered = ordered.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(segments, SEGMENTS).write.parquet(path)


SEGMENT_SCHEMA = pa.schema(
    [
        ("part", pa.int32()),
        ("segment", pa.int32()),
        ("id_bits", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())),
        ("n_tokens", pa.list_(pa.int64())),
        ("n_ids", pa.int64()),
        ("blocks", pa.list_(pa.binary())),
        ("checksums", pa.list_(pa.int64())),
    ]
)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file set: ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before it; ``ids`` is binary, four bytes
    per id, lowest first.  A block that does not match its checksum raises an error.
    """
    stored = spark.read.schema(SEGMENTS).parquet(path)
    sizes = stored.select("part", "segment", "n_ids")
    # One row per part, then per segment: small next to the ids.
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("segment")) - F.col("n_ids")
    starts = sizes.join(parts.select("part", before.alias("before")), "part").select(
        "part", "segment", (F.col("before") + inside).alias("segment_start")
    )

    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_ids(row["blocks"], row["checksums"], row["n_ids"], row["id_bits"])
                counts = np.array(row["n_tokens"], np.int64)
                ends = np.cumsum(counts)
                starts = ends - counts
                for first in range(0, len(counts), 1_000):
                    part = slice(first, first + 1_000)
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc_id": pa.array(row["doc_ids"][part], pa.int64()),
                            "start": row["segment_start"] + starts[part],
                            "n_tokens": counts[part],
                            "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part])], pa.binary()),
                        }
                    )

    return stored.join(starts, ["part", "segment"]).mapInArrow(
        documents, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
