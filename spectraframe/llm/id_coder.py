"""Compact storage of token ids: an adaptive range coder that predicts each id from those before it.

Ids are coded in blocks.  Every block starts with an empty model, is coded on its own and
carries a checksum, so any block can be read without the others.

For each id the model asks up to two questions, each answered with probabilities learnt
inside the block:

* Is it the id that last followed the two ids before it (order 2), the one that last
  followed the id before it (order 1), or another?  The chances of the three answers mix
  what both orders know: how often each was right of late, and whether they agree.
* If it is another: which one, by how frequent each id was so far (order 0)?

A block's ids lie in up to ``LANES`` runs of equal length.  Each numpy operation below
advances all runs by one id, and all of them teach the same model.  All arithmetic is on
integers, so blocks read the same on every machine.
"""

from __future__ import annotations

import zlib

import numpy as np

LANES = 8_192
BLOCK_IDS = LANES * 512
LEAST_RUN = 128  # ids in a run, at least, as far as there are enough
ONE = 1 << 16
PAIR_BITS = 18  # size of the table of id pairs
SURE = 3  # highest record of a guess, kept in two bits
AFTER = np.array([0, 1, 0, 2, 1, 3, 1, 3], np.int32)  # the next record, after a wrong and a right guess for each record
STATES = (SURE + 1) ** 2 * 2
SEEN = 8  # what an id that came adds to its weight; ids that never came weigh 1
COUNT_STEPS = 32  # order 0 counts anew after this many steps, sooner in the beginning
U = np.uint64


def _choose(right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a`` where ``right``, else ``b``; faster than a choice by mask where the mask follows no pattern."""
    return b + right * (a - b)


class _Model:
    """What a block's ids so far say about the next ones."""

    def __init__(self, lanes: int, id_bits: int):
        self.before = self.last = np.zeros(lanes, np.int64)
        # For each context the id that last followed it, times four, plus how often that was right.
        self.known = np.zeros(1 << PAIR_BITS, np.int32), np.zeros(1 << id_bits, np.int32)
        self.answers = np.ones((STATES, 3), np.int64)
        self.counts, self.new = np.zeros(1 << id_bits, np.int64), []
        self.count_ids()
        self.share_answers()

    def share_answers(self) -> None:
        """Ends of the answers' intervals in parts of 65536; each keeps at least 32 parts."""
        shares = self.answers * (ONE - 96) // self.answers.sum(axis=1, keepdims=True) + 32
        ends = np.zeros((STATES, 4), np.int64)
        ends[:, 1:3] = np.cumsum(shares, axis=1)[:, :2]
        ends[:, 3] = ONE
        self.ends = ends.ravel()

    def count_ids(self) -> None:
        if self.new:
            self.counts += np.bincount(np.concatenate(self.new), minlength=len(self.counts))
            self.new = []
        self.sums = np.append(0, np.cumsum(SEEN * self.counts + 1))

    def look(self) -> None:
        """Find both orders' guesses for the next ids, and the state that their answers depend on."""
        pair = ((self.before * 40_503 ^ self.last) * 2_654_435_761 >> 15) & ((1 << PAIR_BITS) - 1)
        self.at = pair, self.last
        known = [table[at] for table, at in zip(self.known, self.at)]
        self.guesses = [x >> 2 for x in known]
        self.records = [x & SURE for x in known]
        self.state = (self.records[0] << 3) + (self.records[1] << 1) + (self.guesses[0] == self.guesses[1])

    def learn(self, step: int, ids: np.ndarray, answer: np.ndarray) -> None:
        self.answers += np.bincount(self.state * 3 + answer, minlength=STATES * 3).reshape(STATES, 3)
        short = ids.astype(np.int32)
        for table, at, guess, record in zip(self.known, self.at, self.guesses, self.records):
            right = guess == short
            table[at] = (_choose(right | (record == 0), short, guess) << 2) + AFTER[(record << 1) + right]
        self.before, self.last = self.last, ids
        self.new.append(ids)
        if step % COUNT_STEPS == 0 or step & (step - 1) == 0:
            self.count_ids()
        if step % 4 == 0 or step < 16:
            self.share_answers()


class _Encoder:
    """Range coders of all runs.  Words of 16 bits leave at the top; a late carry is added to the last."""

    def __init__(self, lanes: int):
        self.low, self.width = np.zeros(lanes, U), np.full(lanes, 1 << 48, U)
        self.words = np.zeros((lanes, 512), np.int64)
        self.used = np.zeros(lanes, np.int64)

    def put(self, lanes: np.ndarray | slice, start: np.ndarray, end: np.ndarray, total: int) -> None:
        """Narrow the interval to the parts from ``start`` to ``end`` of ``total``."""
        unit = self.width[lanes] // U(total)
        low, width = self.low[lanes] + start.view(U) * unit, (end - start).view(U) * unit
        over = np.flatnonzero(low >> U(48))
        if len(over):
            late = over if isinstance(lanes, slice) else lanes[over]
            self.words[late, self.used[late] - 1] += 1
            low[over] &= U((1 << 48) - 1)
        small = np.flatnonzero(width < U(1 << 32))
        if len(small):
            out = small if isinstance(lanes, slice) else lanes[small]
            used, ready = self.used[out], low[small]
            if used.max() + 8 > self.words.shape[1]:
                self.words = np.pad(self.words, ((0, 0), (0, self.words.shape[1])))
            self.words[out, used] = ready >> U(32)
            self.used[out] = used + 1
            low[small] = (ready & U((1 << 32) - 1)) << U(16)
            width[small] <<= U(16)
        self.low[lanes], self.width[lanes] = low, width

    def finish(self) -> bytes:
        """The lengths of all runs in words, then their words."""
        lanes = np.arange(len(self.low))
        for shift in (32, 16, 0):
            self.words[lanes, self.used] = (self.low >> U(shift)) & U(0xFFFF)
            self.used += 1
        while (self.words[:, 1:] >> 16).any():  # settle the carries, word by word
            self.words[:, :-1] += self.words[:, 1:] >> 16
            self.words[:, 1:] &= 0xFFFF
        coded = self.words[np.arange(self.words.shape[1]) < self.used[:, None]]
        return self.used.astype("<u4").tobytes() + coded.astype("<u2").tobytes()


class _Decoder:
    def __init__(self, block: bytes, lanes: int):
        sizes = np.frombuffer(block, "<u4", lanes).astype(np.int64)
        self.words = np.append(np.frombuffer(block, "<u2", offset=4 * lanes), np.zeros(3, np.uint16)).astype(U)
        self.next = np.minimum(np.cumsum(sizes) - sizes, len(self.words) - 3)
        self.value, self.width = np.zeros(lanes, U), np.full(lanes, 1 << 48, U)
        for _ in range(3):
            self.value = (self.value << U(16)) | self.words[self.next]
            self.next += 1

    def place(self, lanes: np.ndarray | slice, total: int) -> np.ndarray:
        """Where the codes lie, in parts of ``total``."""
        return np.minimum(self.value[lanes] // (self.width[lanes] // U(total)), U(total - 1)).view(np.int64)

    def put(self, lanes: np.ndarray | slice, start: np.ndarray, end: np.ndarray, total: int) -> None:
        """Leave the interval that was read behind."""
        unit = self.width[lanes] // U(total)
        value, width = self.value[lanes] - start.view(U) * unit, (end - start).view(U) * unit
        small = np.flatnonzero(width < U(1 << 32))
        if len(small):
            read = small if isinstance(lanes, slice) else lanes[small]
            at = self.next[read]
            value[small] = (value[small] << U(16)) | self.words[np.minimum(at, len(self.words) - 1)]
            width[small] <<= U(16)
            self.next[read] = at + 1
        self.value[lanes], self.width[lanes] = value, width


def _run(ids: np.ndarray, id_bits: int, coder: _Encoder | _Decoder) -> None:
    """Advance all runs id by id.  ``ids`` (position, run) is read when encoding, filled when decoding."""
    decoding, everywhere = isinstance(coder, _Decoder), slice(None)
    model = _Model(ids.shape[1], id_bits)
    for step in range(len(ids)):
        model.look()
        first = model.state * 4
        if decoding:
            place = coder.place(everywhere, ONE)
            answer = (place >= model.ends[first + 1]).view(np.int8) + (place >= model.ends[first + 2])
            true = _choose(answer == 0, *model.guesses).astype(np.int64)
        else:
            true = ids[step]
            answer = (true != model.guesses[0]) * (2 - (true == model.guesses[1]))
        first += answer
        coder.put(everywhere, model.ends[first], model.ends[first + 1], ONE)
        other, sums = np.flatnonzero(answer == 2), model.sums
        if len(other):
            total = int(sums[-1])
            if decoding:
                true[other] = np.searchsorted(sums, coder.place(other, total), side="right") - 1
            value = true[other]
            coder.put(other, sums[value], sums[value + 1], total)
        if decoding:
            ids[step] = true
        model.learn(step + 1, true, answer)


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def _shape(count: int) -> tuple[int, int]:
    """Number and length of a block's runs; the last ones are filled up with zeros."""
    lanes = max(1, min(LANES, count // LEAST_RUN))
    return lanes, -(-count // lanes)


def encode_ids(ids: np.ndarray, id_bits: int) -> tuple[list[bytes], list[int]]:
    """Code ids below ``2 ** id_bits`` (at most 2 ** 22) as blocks; also returns each block's checksum."""
    blocks, sums = [], []
    for first in range(0, len(ids), BLOCK_IDS):
        part = ids[first : first + BLOCK_IDS]
        lanes, length = _shape(len(part))
        grid = np.zeros(lanes * length, np.int64)
        grid[: len(part)] = part
        coder = _Encoder(lanes)
        _run(np.ascontiguousarray(grid.reshape(lanes, length).T), id_bits, coder)
        blocks.append(coder.finish())
        sums.append(_checksum(part))
    return blocks, sums


def decode_ids(blocks: list[bytes], checksums: list[int], count: int, id_bits: int) -> np.ndarray:
    """The ``count`` ids of consecutive blocks, all but the last of which are full."""
    result = np.zeros(count, np.uint32)
    for i, (block, checksum) in enumerate(zip(blocks, checksums)):
        part = result[i * BLOCK_IDS : (i + 1) * BLOCK_IDS]
        lanes, length = _shape(len(part))
        grid = np.zeros((length, lanes), np.int64)
        _run(grid, id_bits, _Decoder(block, lanes))
        part[:] = grid.T.ravel()[: len(part)]
        if _checksum(part) != checksum:
            raise ValueError(f"block {i} does not match its checksum")
    return result
