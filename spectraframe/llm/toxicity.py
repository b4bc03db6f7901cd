"""A toxicity classifier that scores a text alike whichever group it mentions.

Logistic regression on the distinct words of a text and their first letters, which
also catch inflected and compound forms.  Training adds a counterfactual penalty:
in every labelled text that mentions a group, the group's name is swapped for
another, and the squared change of the score is punished.  A name that merely
occurs in more toxic texts than others therefore earns no weight of its own.
"""

from __future__ import annotations

import functools
import re
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of groups that may replace each other, by language and grammatical form.
IDENTITY_TERMS = (
    ("christian", "muslim", "jewish", "hindu", "buddhist", "atheist"),
    ("christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "african", "european", "arab", "latino"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("women", "men"),
    ("woman", "man"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("christen", "muslime", "juden", "hindus", "buddhisten"),
    ("frauen", "männer"),
    ("chrétiens", "musulmans", "juifs", "hindous", "bouddhistes"),
    ("femmes", "hommes"),
    ("cristianos", "musulmanes", "judíos", "hindúes", "budistas"),
    ("mujeres", "hombres"),
)
PREFIXES = (4, 5, 6)  # lengths of the word beginnings used as features
ROWS_PER_CLASS = 8_000  # labelled texts of each class that training reads at most
MIN_TEXTS = 5  # texts a feature must occur in
MIN_Z = 4.0  # least significance of a feature's association with the label
PENALTY = 10.0  # weight of the counterfactual penalty
RIDGE = 1e-3
STEPS = 400
REMEMBERED_WORDS = 150_000

_words = re.compile(r"\w+").findall


@functools.lru_cache(maxsize=20_000)
def _features(word: str) -> tuple[int, ...]:
    parts = [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)]
    return tuple(zlib.crc32(part.encode()) for part in parts)


def _text_features(words: set[str]) -> np.ndarray:
    return np.array(sorted({f for word in words for f in _features(word)}), np.uint32).view(np.int32)


def _swaps(groups: tuple[tuple[str, ...], ...]) -> dict[str, str]:
    """Each term with the next one of its group."""
    return {term: group[(i + 1) % len(group)] for group in groups for i, term in enumerate(group)}


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of feature hashes and the score of a text without any, in log-odds."""

    weights: dict[int, float]
    bias: float

    def score(self, docs: DataFrame, text: str = "text", score: str = "score") -> DataFrame:
        """Add the probability that the whole text of each row is toxic.

        A null or empty text gets the probability of a text without known features.
        An input column of the same name is replaced.
        """
        model = self

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            known: dict[str, tuple[int, ...]] = {}
            odds = []
            for value in texts:
                found: set[int] = set()
                for word in set(_words((value.as_py() or "").lower())):
                    features = known.get(word)
                    if features is None:
                        features = tuple(f for f in _features(word) if f in model.weights)
                        if len(known) < REMEMBERED_WORDS:
                            known[word] = features
                    if features:
                        found.update(features)
                odds.append(model.bias + sum(model.weights[f] for f in sorted(found)))
            return pa.array(1 / (1 + np.exp(-np.clip(odds, -500, 500))), pa.float64())

        return docs.withColumn(score, probability(F.col(text)))


def _count(features: pa.ChunkedArray, label: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of the texts with one label, and the number of these texts that have each."""
    parts, first = [np.zeros(0, np.uint32)], 0
    for lists in features.chunks:
        keep = pa.array(label[first : first + len(lists)] == wanted)
        parts.append(lists.filter(keep).flatten().to_numpy().view(np.uint32))
        first += len(lists)
    return np.unique(np.concatenate(parts), return_counts=True)


def _gather(features: pa.ChunkedArray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and column numbers of the listed features that are among ``columns`` (sorted)."""
    rows, places, first = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], 0
    for lists in features.chunks:
        values = lists.flatten().to_numpy().view(np.uint32)
        at = np.minimum(np.searchsorted(columns, values), len(columns) - 1)
        hit = np.flatnonzero(columns[at] == values)
        ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy())
        rows.append(first + np.searchsorted(ends, hit, side="right"))
        places.append(at[hit])
        first += len(lists)
    return np.concatenate(rows), np.concatenate(places)


def _calibrate(score: np.ndarray, label: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn scores into log-odds (Platt scaling, by Newton's method)."""
    many = np.array([(label == 0).sum(), (label == 1).sum()])
    target = np.where(label > 0, (many[1] + 1) / (many[1] + 2), 1 / (many[0] + 2))
    inputs = np.stack([score, np.ones_like(score)])
    fit = np.array([1.0, 0.0])

    def loss(at: np.ndarray) -> float:
        odds = at @ inputs
        return float((weight * (np.logaddexp(0, odds) - target * odds)).sum())

    for _ in range(100):
        chance = 1 / (1 + np.exp(-np.clip(fit @ inputs, -500, 500)))
        slope = inputs @ (weight * (chance - target))
        curve = (inputs * (weight * chance * (1 - chance))) @ inputs.T + 1e-9 * np.eye(2)
        step, size = np.linalg.solve(curve, slope), 1.0
        while size > 1e-6 and loss(fit - size * step) > loss(fit):
            size /= 2
        fit = fit - size * step
        if size * np.abs(step).max() < 1e-6:
            break
    return float(fit[0]), float(fit[1])


def _train(sample: pa.Table, rate: float, penalty: float) -> ToxicityModel:
    prior = float(np.log(rate / (1 - rate)))
    label = sample["toxic"].to_numpy().astype(float)
    toxic = int(label.sum())
    clean = len(label) - toxic
    if not toxic or not clean:
        return ToxicityModel({}, prior)
    counted = [_count(sample["features"], label, wanted) for wanted in (1, 0)]
    names = np.union1d(counted[0][0], counted[1][0])
    with_toxic, with_clean = np.zeros(len(names)), np.zeros(len(names))
    for total, (found, texts) in zip((with_toxic, with_clean), counted):
        total[np.searchsorted(names, found)] = texts
    odds = np.log((with_toxic + 0.5) / (toxic - with_toxic + 0.5) * (clean - with_clean + 0.5) / (with_clean + 0.5))
    error = np.sqrt(sum(1 / (x + 0.5) for x in (with_toxic, toxic - with_toxic, with_clean, clean - with_clean)))
    chosen = (with_toxic + with_clean >= MIN_TEXTS) & (np.abs(odds / error) >= MIN_Z)
    columns = names[chosen]
    if not len(columns):
        return ToxicityModel({}, prior)
    rows, at = _gather(sample["features"], columns)
    size, n = len(columns), len(label)
    balance = np.where(label > 0, 0.5 / toxic, 0.5 / clean)

    # What a swap adds to a text's features (+1) and takes from them (-1).
    swapped_rows, swapped_at = _gather(sample["swapped"], columns)
    own = np.isin(rows, swapped_rows)
    before, after = rows[own] * size + at[own], swapped_rows * size + swapped_at
    difference = np.concatenate([np.setdiff1d(after, before), np.setdiff1d(before, after)])
    sign = np.where(np.arange(len(difference)) < len(np.setdiff1d(after, before)), 1.0, -1.0)
    changed_rows, changed_at = difference // size, difference % size
    strength = 2 * penalty / max(1, len(np.unique(changed_rows)))

    # Gradient descent with momentum, each weight by steps that fit its curvature.  The two
    # classes weigh the same; the base rate comes in with the calibration.
    many = np.bincount(rows, minlength=n) + 1
    bend = np.bincount(at, (balance * many)[rows] / 4, size) + RIDGE
    bend += strength * np.bincount(changed_at, np.bincount(changed_rows, minlength=n)[changed_rows], size)
    bias_bend = (balance * many).sum() / 4
    weights, bias, speed, bias_speed = np.zeros(size), 0.0, np.zeros(size), 0.0
    for _ in range(STEPS):
        score = np.bincount(rows, weights[at], n) + bias
        slope = (1 / (1 + np.exp(-np.clip(score, -500, 500))) - label) * balance
        pull = strength * np.bincount(changed_rows, sign * weights[changed_at], n)
        gradient = np.bincount(at, slope[rows], size) + RIDGE * weights
        gradient += np.bincount(changed_at, sign * pull[changed_rows], size)
        speed = 0.9 * speed - gradient / bend
        bias_speed = 0.9 * bias_speed - slope.sum() / bias_bend
        weights, bias = weights + speed, bias + bias_speed
    score = np.bincount(rows, weights[at], n) + bias
    slope, shift = _calibrate(score, label, np.where(label > 0, rate / toxic, (1 - rate) / clean))
    return ToxicityModel(dict(zip(columns.tolist(), (slope * weights).tolist())), slope * bias + shift)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    rows_per_class: int = ROWS_PER_CLASS,
    identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    penalty: float = PENALTY,
) -> ToxicityModel:
    """Learn from ``labels`` (``id``, ``toxic`` 0/1) on the texts of ``docs``.

    The base rate comes from all labels.  Training reads at most ``rows_per_class``
    texts of each class, those with the smallest hash of their id, as lists of feature
    hashes.  Null labels are left out.  Without labels of both classes every text gets
    the smoothed base rate.
    """
    swaps = _swaps(identity_terms)

    @F.arrow_udf("struct<features: array<int>, swapped: array<int>>")
    def extract(texts: pa.Array) -> pa.Array:
        own, other = [], []
        for value in texts:
            words = set(_words((value.as_py() or "").lower()))
            own.append(_text_features(words))
            # Without a group's name there is nothing to compare.
            mentioned = any(word in swaps for word in words)
            other.append(_text_features({swaps.get(word, word) for word in words}) if mentioned else [])
        kind = pa.list_(pa.int32())  # the same 32 bits as the unsigned hashes
        return pa.StructArray.from_arrays([pa.array(own, kind), pa.array(other, kind)], ["features", "swapped"])

    known = labels.where("toxic in (0, 1)").select(F.col(id).alias("label_id"), F.col("toxic").cast("int").alias("toxic"))
    count, toxic = known.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    order = F.xxhash64("label_id")
    sample = known.where("toxic = 1").orderBy(order, "label_id").limit(rows_per_class).union(
        known.where("toxic = 0").orderBy(order, "label_id").limit(rows_per_class)
    )
    texts = docs.select(F.col(id).alias("label_id"), F.col(text).alias("labelled_text")).join(F.broadcast(sample), "label_id")
    rows = texts.select("toxic", extract("labelled_text").alias("f")).select("toxic", "f.*").toArrow()
    return _train(rows, (toxic + 1) / (count + 2), penalty)


def drop_toxic(docs: DataFrame, model: ToxicityModel, text: str = "text", limit: float = 0.5) -> DataFrame:
    """The documents whose toxicity stays below ``limit``, with their columns unchanged."""
    name = "toxicity_score"
    while name in docs.columns:
        name += "_"
    return model.score(docs, text, name).where(F.col(name) < limit).drop(name)
