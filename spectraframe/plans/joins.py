"""Joins against small side tables, broadcast only behind a measured size.

Side tables here (per-run maxima, requested scans, zoom windows, index offsets)
usually hold a few rows per run, but they grow with the number of runs.  The
helper materializes the side table, counts it and broadcasts it only below a
row bound; above the bound the join stays a shuffle join, which AQE can still
split when one key is skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .workspace import materialize

# Largest side table, in rows, that is copied to every executor.
DEFAULT_BROADCAST_ROWS = 2_000_000


def measure_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> tuple[DataFrame, bool]:
    """``df`` materialized, and whether it has at most ``max_rows`` rows."""
    side = materialize(df)
    return side, side.count() <= max_rows


def sized_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` materialized; wrapped in a broadcast hint when it has at most ``max_rows`` rows."""
    side, small = measure_side(df, max_rows)
    return F.broadcast(side) if small else side


def null_safe_keys(left_keys: list[str], right_keys: list[str]) -> Column:
    """``l1 <=> r1 AND l2 <=> r2 ...`` over column names that differ on the two sides."""
    return reduce(
        lambda a, b: a & b,
        [F.col(lk).eqNullSafe(F.col(rk)) for lk, rk in zip(left_keys, right_keys, strict=True)],
    )


def join_side(
    big: DataFrame,
    side: DataFrame,
    keys: list[str],
    how: str = "inner",
    max_rows: int = DEFAULT_BROADCAST_ROWS,
    null_safe: bool = True,
) -> DataFrame:
    """Join ``big`` to a side table on ``keys`` (null equals null), keeping ``big``'s key columns.

    The side's key columns are renamed before the join so that the two inputs
    never share attribute names, even when ``side`` was derived from ``big``.
    With ``null_safe=False`` the keys compare with plain equality, which lets
    Spark prune partitions of ``big`` on them.
    """
    renamed = [f"__side_{i}" for i in range(len(keys))]
    side = side.select(
        *[F.col(k).alias(r) for k, r in zip(keys, renamed, strict=True)],
        *[c for c in side.columns if c not in keys],
    )
    side = sized_side(side, max_rows)
    if null_safe:
        condition = null_safe_keys(keys, renamed)
    else:
        condition = reduce(
            lambda a, b: a & b, [F.col(k) == F.col(r) for k, r in zip(keys, renamed, strict=True)]
        )
    out = big.join(side, condition, how)
    return out.drop(*renamed) if how not in ("left_semi", "left_anti") else out
