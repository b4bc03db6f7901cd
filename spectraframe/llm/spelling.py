"""Spelling variants: rare words that differ by one letter from a much more frequent one.

1. The words of all texts are counted.
2. Two words within one edit agree in the first or the last half of their letters, so
   words meet only in groups that share such a half.  Groups that are still large are
   halved again, by the half of what remains, until every group fits into a task.
3. Within a group the sorted words are scanned with a banded edit matrix.  A word reuses
   the rows of the letters it shares with the word before, and words whose shared
   beginning is already more than one edit away are skipped together.
4. Each word's form is its most frequent near word, if that is frequent enough; forms are
   followed to their root.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spectraframe.plans.workspace import materialize_table

LEAST_LENGTH = 6
LEAST_COUNT = 5
LEAST_RATIO = 5  # how many times as frequent a form must be
GROUP_WORDS = 5_000
NEAR_AT_ONCE = 20_000  # near words that a task holds before it hands them on

NEAR = pa.schema([("word", pa.string()), ("near", pa.string()), ("near_n", pa.int64())])


def word_counts(docs: DataFrame, text: str = "text", least_length: int = 1) -> DataFrame:
    """How often (``n``) each ``word`` occurs in all texts: runs of at least ``least_length`` Latin letters, A-Z as a-z."""
    runs = F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    counts = docs.select(F.explode(runs).alias("run")).groupBy("run").agg(F.count("*").alias("n"))
    # Each distinct run is lower-cased once, not each occurrence.
    word = F.translate("run", ascii_uppercase, ascii_lowercase).alias("word")
    return counts.groupBy(word).agg(F.sum("n").alias("n"))


def within_one_edit(words: list[str]) -> Iterator[tuple[int, int]]:
    """Pairs (i, j), i < j, of sorted distinct words that one insertion, deletion or replacement apart."""
    shared = [0] * (len(words) + 1)  # letters shared with the word before; nothing follows the last
    for i in range(1, len(words)):
        a, b = words[i - 1], words[i]
        depth, most = 0, min(len(a), len(b))
        while depth < most and a[depth] == b[depth]:
            depth += 1
        shared[i] = depth
    for i, word in enumerate(words[:-1]):
        # Row d of the edit matrix: edits from a candidate's first d letters to the word's first d - 1, d and d + 1.
        length, padded = len(word), word + "\0\0"
        rows = [(2, 0, 1)] + [(1, 0, 1)] * length
        j = i + 1
        while j < len(words):
            other, depth = words[j], shared[j]
            before, here, after = rows[depth]
            del rows[depth + 1 :]
            for depth in range(depth + 1, len(other) + 1):
                letter = other[depth - 1]
                before = min(before + (depth < 2 or letter != padded[depth - 2]), here + 1)
                same = here + (depth > length or letter != padded[depth - 1])
                here = min(same, before + 1, after + 1)
                after = min(after + (depth >= length or letter != padded[depth]), here + 1)
                rows.append((before, here, after))
                if before > 1 and here > 1 and after > 1:
                    break
                if depth > length + 1:
                    break
            else:
                gap = length - len(other)
                if -1 <= gap <= 1 and (before, here, after)[gap + 1] == 1:
                    yield i, j
                j += 1
                continue
            j += 1
            while j < len(words) and shared[j] >= depth:
                j += 1


def _halved(groups: DataFrame) -> DataFrame:
    """Each word in two groups: by the first and by the last half of what its group does not share yet."""
    half, size = F.expr("shorter div 2"), F.length("rest")
    start, end = F.col("rest").substr(F.lit(1), half), F.col("rest").substr(size - half + 1, half)
    parts = F.inline(
        F.array(
            F.struct(
                F.concat("group", F.lit("<"), start).alias("next_group"),
                F.col("rest").substr(half + 1, size).alias("next_rest"),
            ),
            F.struct(
                F.concat("group", F.lit(">"), end).alias("next_group"),
                F.col("rest").substr(F.lit(1), size - half).alias("next_rest"),
            ),
        )
    )
    return groups.select("word", "n", (F.col("shorter") - half).alias("shorter"), parts).select(
        F.col("next_group").alias("group"), "word", "n", F.col("next_rest").alias("rest"), "shorter"
    )


def _word_groups(words: DataFrame, group_words: int) -> DataFrame:
    """Words by groups of at most ``group_words`` in which every two near words meet at least once."""
    # A pair is as long as its shorter word, so a word joins the pairs of its own length and of one less.
    sizes = F.explode(F.array(F.length("word"), F.length("word") - 1))
    groups = words.select("word", "n", F.col("word").alias("rest"), sizes.alias("shorter"))
    groups = _halved(groups.withColumn("group", F.col("shorter").cast("string")))
    done = None
    while True:
        counts = materialize_table(groups.groupBy("group").agg(F.count("*").alias("size"), F.max("shorter").alias("left")).where("size > 1"), "word-groups")
        large = counts.where((F.col("size") > group_words) & (F.col("left") > 1)).select("group")
        small = groups.join(counts.where((F.col("size") <= group_words) | (F.col("left") <= 1)).select("group"), "group", "left_semi")
        done = small if done is None else done.union(small)
        if large.isEmpty():
            return done
        groups = materialize_table(_halved(groups.join(large, "group", "left_semi")), "large-word-groups")


def scan_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The near words within each group of a task, at most ``NEAR_AT_ONCE`` rows at a time."""

    def found():
        for batch in batches:
            for group in batch[0]:
                members = sorted(zip(*(group.values.field(x).to_pylist() for x in ("rest", "word", "n"))))
                for i, j in within_one_edit([rest for rest, _, _ in members]):
                    (_, word, n), (_, near, near_n) = members[i], members[j]
                    yield word, near, near_n
                    yield near, word, n

    for rows in batched(found(), NEAR_AT_ONCE):
        yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), NEAR.types)], schema=NEAR)


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """Every ``word`` with each ``near`` word, one edit away, and that word's count (``near_n``).

    ``words`` holds distinct words with their counts (``word``, ``n``).
    """
    members = F.collect_list(F.struct("rest", "word", "n")).alias("members")
    groups = _word_groups(words, group_words).groupBy("group").agg(members).select("members")
    return groups.mapInArrow(scan_groups, "word string, near string, near_n bigint").distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """Follow each ``word``'s ``form`` to the last; every round doubles the steps taken."""
    hops = materialize_table(forms.select("word", F.col("form").alias("root")), "spelling-roots")
    while True:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if hops.join(further, "root", "left_semi").isEmpty():
            return hops
        hops = materialize_table(
            hops.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")), "spelling-roots"
        )


def group_spellings(
    docs: DataFrame,
    text: str = "text",
    least_length: int = LEAST_LENGTH,
    least_count: int = LEAST_COUNT,
    least_ratio: int = LEAST_RATIO,
    group_words: int = GROUP_WORDS,
) -> DataFrame:
    """One row per frequent word of the texts with the more frequent spelling it belongs to.

    Columns: ``word``; ``n``, its occurrences in all texts; ``n_near``, how many other such
    words are one edit away; ``form`` and ``form_n``, the most frequent of these (the
    smallest on ties) and its count, null unless it occurs at least ``least_ratio`` times
    as often; ``root``, where following the forms ends, the word itself without a form.

    Null and empty texts have no words; repeated rows count each time; other columns are
    not read; an empty table gives no rows.
    """
    words = materialize_table(word_counts(docs, text, max(2, least_length)).where(F.col("n") >= least_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near", "near_n")).alias("best")
    near = near_words(words, group_words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = F.col("best.near_n") >= least_ratio * F.col("n")
    formed = materialize_table(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.near")).alias("form"),
            F.when(enough, F.col("best.near_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    return formed.join(_roots(formed.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
