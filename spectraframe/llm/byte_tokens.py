"""Ids of byte-level tokenizers, computed by the faster of two libraries that agree on them.

A plain byte-level tokenizer of the tokenizers library is its vocabulary in merge order
and a pattern that splits texts.  The tiktoken library gives the same ids from these two
in about a fifth of the time.  Tokenizers with more to them, texts that hold a special
token, and texts with very long unbroken runs go through the tokenizers library itself.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer splits a text before it merges bytes; merges never cross a split.
SPLITS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
LONG_RUN = 2_000  # tiktoken's time grows with the square of a run's length


def _has_long_run(text: str) -> bool:
    """Whether some run of visible signs or of white space may be ``LONG_RUN`` long: it then fills a whole step."""
    step = LONG_RUN // 2
    parts = (text[i : i + step] for i in range(0, len(text) - step + 1, step))
    return any(part.isspace() or len(part.split(None, 1)[0]) == step for part in parts)


def byte_signs() -> dict[str, int]:
    """The byte that each sign of a vocabulary stands for: printable Latin-1 is itself, others start at U+0100."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


class ByteTokenizer:
    """Encodes texts as the tokenizers library does, without adding special tokens.

    With ``special`` false, the strings of special tokens in a text are ordinary text.
    ``bytes`` holds the bytes that each id stands for.
    """

    def __init__(self, definition: str, special: bool = True):
        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = not special
        parts, signs, vocabulary = json.loads(definition), byte_signs(), self.library.get_vocab()
        added = {token["content"] for token in parts.get("added_tokens", ())}
        self.special = sorted(added) if special else []
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = token.encode() if token in added else bytes(signs.get(sign, 63) for sign in token)
        model, splitter = parts["model"], parts.get("pre_tokenizer") or {}
        merges = [merge if isinstance(merge, str) else " ".join(merge) for merge in model.get("merges", ())]
        places = [vocabulary.get(merge.replace(" ", ""), -1) for merge in merges]
        self.fast = None
        if (
            model.get("type") == "BPE"
            and splitter.get("type") == "ByteLevel"
            and not splitter.get("add_prefix_space")
            and splitter.get("use_regex", True)
            and not parts.get("normalizer")
            and not model.get("ignore_merges")
            and places == sorted(set(places))
            and all(signs.keys() >= set(token) for token in vocabulary.keys() - added)
        ):
            ranks = {self.bytes[i]: i for token, i in vocabulary.items() if token not in added}
            self.fast = tiktoken.Encoding("bytes", pat_str=SPLITS, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> np.ndarray:
        if self.fast is None or any(token in text for token in self.special) or _has_long_run(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.fast.encode_ordinary(text), np.uint32)
