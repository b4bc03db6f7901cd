"""Chat transcripts in one canonical form, with the speakers recovered where they are not named.

A transcript is a sequence of rows of text.  A row may name its speaker in a column of
its own or in the text (``User: ...``), may hold several turns, or may lack any mark.  A
hidden Markov model reads it line by line.  Its states say who speaks and whether a turn
starts; its observations are the speaker marks, the row starts and the look of each line,
whose frequencies are counted on the rows with a known speaker.  The most probable
sequence of states (Viterbi) gives the turns.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spectraframe.plans.indexing import index_within
from spectraframe.plans.joins import join_side

ROLES = ("system", "user", "assistant")
#: Names under which the roles appear.
NAMES = {
    "system": ("system", "instructions"),
    "user": ("user", "human", "customer", "prompter"),
    "assistant": ("assistant", "ai", "bot", "gpt", "model"),
}
#: How likely each role speaks next after the one of the row, in the order of ROLES.
NEXT_SPEAKER = {"system": (0.02, 0.93, 0.05), "user": (0.01, 0.09, 0.9), "assistant": (0.01, 0.94, 0.05)}
FIRST_SPEAKER = (0.3, 0.65, 0.05)
LINE_KINDS = 16  # eight lengths, with and without a question mark at the end
SURE, DOUBT = 14.0, 2.0  # log-odds by which a speaker mark counts, trusted and not
CHUNK = 500  # rows of a conversation that are read at once
CONTEXT = 50  # rows around a chunk that are read with it

_role_of = {name: i for i, role in enumerate(ROLES) for name in NAMES[role]}
_mark = re.compile(rf"\s*(?:<\||\[|\*\*|#+ )?({'|'.join(_role_of)})(?:(?:\||\])>?|\*\*)?\s*(?::(?:\*\*)?|(?<=[>\]]))\s*", re.I)


def _line_kind(line: str) -> int:
    return min(7, len(line).bit_length() // 2 + (len(line) > 300)) * 2 + line.rstrip().endswith("?")


class _Line(NamedTuple):
    """A line of a row, with the speaker mark it may start with."""

    named: int  # the role that a mark or the row names, -1 for none
    trust: float  # how much a state that does not start this role's turn loses
    starts_row: bool
    kind: int
    mark: str
    words: str


def _lines(role: str | None, text: str | None) -> list[_Line]:
    """The lines of a row.

    In a row whose speaker is known, words such as ``Model:`` are mostly ordinary text, so
    only marks in brackets are trusted there.
    """
    speaker, result = _role_of.get((role or "").strip().lower(), -1), []
    for i, line in enumerate((text or "").split("\n")):
        if i == 0 and speaker >= 0:
            result.append(_Line(speaker, SURE, True, _line_kind(line), "", line))
        elif found := _mark.match(line):
            plain = speaker >= 0 and found[0].lstrip()[0] not in "<["
            mark, words = found[0], line[found.end() :]
            result.append(_Line(_role_of[found[1].lower()], DOUBT if plain else SURE, i == 0, _line_kind(words), mark, words))
        else:
            result.append(_Line(-1, 0.0, i == 0, _line_kind(line), "", line))
    return result


def _transitions() -> np.ndarray:
    """Log-probabilities between the states: 0 to 2 start a turn of the role, 3 to 5 go on with it."""
    table = np.full((6, 6), 1e-12)
    for i, role in enumerate(ROLES):
        for state in (i, i + 3):
            table[state, :3] = np.array(NEXT_SPEAKER[role]) * 0.4
            table[state, i + 3] = 0.6
    return np.log(table)


def _states(lines: list[_Line], kinds: np.ndarray) -> list[int]:
    """The most probable states of the lines (Viterbi)."""
    moves = _transitions()
    score = np.log(np.array([*FIRST_SPEAKER, 1e-12, 1e-12, 1e-12]))
    back = []
    for i, (named, trust, starts_row, kind, _, _) in enumerate(lines):
        if i:
            ways = score[:, None] + moves
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0)
        seen = np.tile(kinds[:, kind], 2)
        # A mark nearly always starts its role's turn; most turns start with a row.
        seen = seen + (np.where(np.arange(6) == named, 0.0, -trust) if named >= 0 else np.repeat([-1.0, 0.0], 3))
        score = score + seen + np.repeat([-0.2, -3.0] if starts_row else [-4.0, -0.1], 3)
    states = [int(score.argmax())]
    for way in reversed(back):
        states.append(int(way[states[-1]]))
    return states[::-1]


def _line_kind_odds(turns: DataFrame, role: str, text: str) -> np.ndarray:
    """Log-probability of each kind of line by role, counted on the rows with a known speaker."""

    @F.arrow_udf("array<int>")
    def kinds(texts: pa.Array) -> pa.Array:
        return pa.array([[_line_kind(x) for x in (t.as_py() or "").split("\n")] for t in texts], pa.list_(pa.int32()))

    known = turns.select(F.lower(F.trim(F.col(role))).alias("name"), kinds(F.col(text)).alias("kinds"))
    counts = np.ones((len(ROLES), LINE_KINDS))
    listed = known.where(F.col("name").isin(*_role_of)).select("name", F.explode("kinds").alias("kind"))
    for name, kind, n in listed.groupBy("name", "kind").count().collect():  # a few dozen rows
        counts[_role_of[name], kind] += n
    return np.log(counts / counts.sum(axis=1, keepdims=True))


def format_chats(
    turns: DataFrame, conversation: str = "conv_id", position: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The turns of each transcript as ``conversation``, ``position``, ``piece``, ``role``, ``mark``, ``text``, ``rendered``.

    No word is lost: ``mark`` is the speaker mark that was taken off the text, and a row's
    pieces, each with its mark before its text, joined by line ends give back its text.

    Usually a row is one turn.  A row that holds several gives several pieces, numbered
    from 0.  A row that goes on with the turn before it has ``continued`` set and no
    header in ``rendered``, so joining ``rendered`` in order gives the whole transcript.

    Rows are read in order of position, then role and text; null positions come first.
    Null and empty texts are turns without words.  Rows with a null conversation form one
    transcript.  Conversations of more than ``CHUNK`` rows are numbered row by row and read
    in chunks that overlap, so none has to fit into one task, whatever its positions are.
    Repeated rows are turns of their own.  Further input columns are not returned.  An empty
    table gives no rows.
    """
    odds = _line_kind_odds(turns, role, text)
    rows = turns.select(
        F.col(conversation).alias("conversation"),
        F.col(position).cast("bigint").alias("turn"),
        F.col(role).alias("role"),
        F.col(text).alias("text"),
    )
    long = rows.groupBy("conversation").count().where(F.col("count") > CHUNK).select("conversation", F.lit(True).alias("long"))
    rows = join_side(rows, long, ["conversation"], "left")
    numbered = index_within(rows.where("long"), ["conversation"], ["turn", "role", "text"], "place")
    placed = rows.where("long is null").withColumn("place", F.lit(0)).unionByName(numbered)
    shifts = [F.greatest(F.floor((F.col("place") + shift) / CHUNK), F.lit(0)) for shift in (0, -CONTEXT, CONTEXT)]
    chunks = (
        placed.select("conversation", F.struct("turn", "role", "text", "place").alias("row"), F.explode(F.array_distinct(F.array(*shifts))).alias("chunk"))
        .groupBy("conversation", "chunk")
        .agg(F.array_sort(F.collect_list("row")).alias("rows"))
    )

    @F.arrow_udf("array<struct<turn: bigint, piece: int, role: string, continued: boolean, mark: string, text: string>>")
    def parse(numbers: pa.Array, rows: pa.Array) -> pa.Array:
        result = []
        for chunk, group in zip(numbers.to_pylist(), rows):
            group = sorted(group.as_py(), key=lambda x: (x["turn"] is not None, x["turn"] or 0))
            lines = [_lines(x["role"], x["text"]) for x in group]
            states = iter(_states([line for part in lines for line in part], odds))
            pieces = []
            for x, part in zip(group, lines):
                found = []
                for line in part:
                    state = next(states)
                    # Only a mark that really starts a turn is taken off the text.
                    mark = line.mark if state == line.named else ""
                    if line.starts_row or state < 3:
                        found.append((state, mark, []))
                    found[-1][2].append(line.words if mark else line.mark + line.words)
                if x["place"] // CHUNK == chunk:
                    pieces += [
                        {"turn": x["turn"], "piece": i, "role": ROLES[state % 3], "continued": state >= 3, "mark": mark, "text": "\n".join(words)}
                        for i, (state, mark, words) in enumerate(found)
                    ]
            result.append(pieces)
        return pa.array(result, PIECES)

    header = F.when(F.col("continued"), "").otherwise(F.concat(F.lit("<|"), "role", F.lit("|>\n")))
    return (
        chunks.select("conversation", F.inline(parse("chunk", "rows")))
        .withColumn("rendered", F.concat(header, "text", F.lit("\n")))
        .withColumnsRenamed({"conversation": conversation, "turn": position})
    )


PIECES = pa.list_(
    pa.struct([("turn", pa.int64()), ("piece", pa.int32()), ("role", pa.string()), ("continued", pa.bool_()), ("mark", pa.string()), ("text", pa.string())])
)
