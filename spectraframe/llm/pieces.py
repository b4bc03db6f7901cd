"""SentencePiece encoding and decoding of whole documents.

Normalized texts are cut where no piece of the model can span (before a space, around a
line break), so each segment has the same ids wherever it stands.  Most segments are
words that come again and again: each one is encoded once per slice of about a million
characters, and the ids of the texts are put together from these.  Nothing is kept from
one slice to the next, so memory does not grow with the number of different words.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"  # how the model writes a space
SLICE_CHARS = 1_000_000  # characters encoded at a time, bounds temporary objects
# Appended to a model, these fields of its normalizer replace the earlier ones: no character map,
# no leading space, no spaces removed or escaped.  So text that is normalized already stays as it is.
AS_IT_IS = b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00"


class PieceEncoder:
    """Encodes texts exactly as the SentencePiece library does with the same merge-type model."""

    def __init__(self, model: bytes):
        self.library = sp = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + AS_IT_IS)
        self.end_id = sp.eos_id()
        ids = range(sp.get_piece_size())
        pieces = [sp.id_to_piece(i) for i in ids if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i))]
        inner_space = any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        # Without byte pieces, neighbouring unknown characters share an id, so a line break is no cut.
        line_break = "\n" if any(map(sp.is_byte, ids)) and not any("\n" in piece for piece in pieces) else ""
        self.segments = re.compile(
            r"[^\n]+|\n+"
            if inner_space and line_break
            else r"(?s:.+)"
            if inner_space
            else f"{SPACE}*[^{SPACE}{line_break}]+|{SPACE}+|\n"
        ).findall

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """All ids of each text, without end ids."""
        split = [self.segments(self.library.normalize(text)) for text in texts]
        distinct = list(set().union(*split))
        encoded = self.plain.encode(distinct, num_threads=1)
        ids = dict(zip(distinct, (array("i", x).tobytes() for x in encoded)))
        return [np.frombuffer(b"".join(map(ids.__getitem__, segments)), np.int32) for segments in split]

    def encode(self, text: str) -> np.ndarray:
        """All ids of ``text``, without an end id."""
        return self.encode_all([text])[0]


@functools.lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _slices(texts: pa.Array):
    """The texts as lists of about ``SLICE_CHARS`` characters; null counts as empty."""
    chunk, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        chunk.append(value)
        size += len(value)
        if size >= SLICE_CHARS:
            yield chunk
            chunk, size = [], 0
    yield chunk


def encode_pieces(docs: DataFrame, model_path: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int, closed by the model's end id) for the whole text of each row.

    Ids equal those of the SentencePiece library for the merge-type model at
    ``model_path``, which the driver reads and ships to the tasks.  A null or empty
    text gives the end id alone.  Texts of any length are encoded whole.  An input
    column named ``token_ids`` is replaced; all others stay, and so do repeated rows.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        encoder = _encoder(model)
        end = np.array([encoder.end_id], np.int32)
        values, counts = [], [np.zeros(1, np.int32)]
        for chunk in _slices(texts):
            encoded = encoder.encode_all(chunk)
            counts.append(np.array([len(x) + 1 for x in encoded], np.int32))
            values.append(np.concatenate([y for x in encoded for y in (x, end)] or [end[:0]]))
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(values))

    return docs.withColumn("token_ids", ids(F.col(text)))


def decode_pieces(docs: DataFrame, model_path: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded_text``, the text that the model's ids in ``token_ids`` stand for.

    Control ids such as the end id give no text.  Null ids give an empty text.  An
    input column named ``decoded_text`` is replaced.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    @F.arrow_udf("string")
    def texts(ids: pa.Array) -> pa.Array:
        library = _encoder(model).library
        return pa.array(
            [library.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in ids],
            pa.string(),
        )

    return docs.withColumn("decoded_text", texts(F.col(token_ids)))
