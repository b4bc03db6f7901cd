"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the mixture over its present
share.  How often a document appears is a Poisson number with that mean, found by
inverting the distribution at a uniform number hashed from a seed and the document.
So every document decides for itself, the same input and seed give the same mixture,
and no source is ever gathered in one place.  The copies are then dealt out and
ordered by a hash of their own, which shuffles the mixture globally.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType


def _free_name(columns: list[str], name: str) -> str:
    while name in columns:
        name += "_"
    return name


def repetition_rates(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    temperature: float = 0.5,
    size: float = 1.0,
    source: str = "source",
    amount: Column | None = None,
) -> DataFrame:
    """One row per source: ``mixed_source`` and ``rate``, the mean repetitions of its documents.

    ``weights`` gives target weights by source; sources it lacks get none and leave the
    mixture.  Without it a source weighs its amount to the power ``temperature``.
    ``amount`` measures a document (default: each counts 1) and ``size`` is the
    mixture's expected amount relative to the input's.  Null is a source like others.
    """
    sums = docs.groupBy(F.col(source).alias("mixed_source")).agg(
        F.sum((F.lit(1) if amount is None else amount).cast("double")).alias("amount")
    )
    sums = sums.where("amount > 0")
    if weights is None:
        sums = sums.withColumn("weight", F.pow("amount", F.lit(float(temperature))))
    else:
        if any(w < 0 for w in weights.values()) or not sum(weights.values()) > 0:
            raise ValueError("weights must not be negative and need a positive sum")
        given = docs.sparkSession.createDataFrame(
            [(name, float(w)) for name, w in weights.items() if w > 0], "name string, weight double"
        )
        sums = sums.join(given, F.col("mixed_source").cast("string").eqNullSafe(F.col("name"))).drop("name")
    totals = sums.agg(F.sum("weight").alias("all_weights"))
    everything = docs.agg(F.sum((F.lit(1) if amount is None else amount).cast("double")).alias("all_amounts"))
    # Both totals are single rows.
    return sums.join(F.broadcast(totals)).join(F.broadcast(everything)).select(
        "mixed_source",
        (F.col("weight") / F.col("all_weights") * F.col("all_amounts") * F.lit(float(size)) / F.col("amount")).alias("rate"),
    )


@F.pandas_udf(ArrayType(DoubleType()))
def _poisson_cdf(rates: pd.Series) -> pd.Series:
    """P(N <= 0), P(N <= 1), ... of Poisson distributions, until the rest is below 1e-15."""
    result = []
    for rate in rates:
        most = int(rate + 12 * np.sqrt(rate) + 30)
        logs = np.concatenate([[0.0], np.cumsum(np.log(np.arange(1, most + 1)))])
        result.append(np.cumsum(np.exp(np.arange(most + 1) * np.log(rate) - rate - logs)))
    return pd.Series(result)


def mix_sources(
    docs: DataFrame, rates: DataFrame, seed: int = 0, id: str = "doc_id", source: str = "source", copy: str | None = None
) -> DataFrame:
    """Replicate each document by a Poisson number with its source's mean rate, in shuffled order.

    ``rates`` comes from :func:`repetition_rates`.  All columns are returned, and with
    ``copy`` the number of each copy (from 1) under that name.  Documents may appear
    never or several times; that is what brings the sources to their weights.  Rows
    with the same id share their number; rows with a null id draw by their other
    columns' hash.
    """
    names = list(docs.columns)
    cdf, target, number, order = (_free_name(names, n) for n in ("mix_cdf", "mix_source", "mix_copy", "mix_order"))
    tables = rates.select(F.col("mixed_source").alias(target), _poisson_cdf("rate").alias(cdf))
    key = F.coalesce(F.col(id).cast("string"), F.xxhash64(*[F.col(f"`{n}`") for n in names]).cast("string"))
    # 53 bits of a hash make a number in [0, 1).
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), key), 11) * F.lit(2.0**-53)
    times = F.size(F.filter(F.col(cdf), lambda p: p <= uniform))
    copies = (
        docs.join(tables, F.col(source).eqNullSafe(F.col(target)))
        .withColumn(number, F.explode(F.sequence(F.lit(0), times)))
        .where(F.col(number) > 0)
        .withColumn(order, F.xxhash64(F.lit(seed + 1), key, F.col(number)))
    )
    shuffled = copies.repartition(F.col(order)).sortWithinPartitions(order)
    return shuffled.select(*[F.col(f"`{n}`") for n in names], *([F.col(number).alias(copy)] if copy else []))
