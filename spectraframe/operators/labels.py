"""Labels of times and m/z values as each run's saved views show them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import TIME_UNITS

DEFAULT_TIME_UNIT, DEFAULT_TIME_PRECISION, DEFAULT_MZ_PRECISION = "second", 2, 1


def exact_label(value: Column, decimals: Column) -> Column:
    """``value`` with exactly ``decimals`` decimals: its exact binary value rounded, halves to even.

    Spark's own number formats start from the shortest decimal text, which differs from
    the binary value after about 15 digits, so Python formats the numbers.
    """

    @F.arrow_udf("string")
    def label(values: pa.Array, places: pa.Array) -> pa.Array:
        pairs = zip(values.to_pylist(), places.to_pylist())
        return pa.array([None if v is None or p is None else f"{v:.{p}f}" for v, p in pairs], pa.string())

    return label(value.cast("double"), decimals)


def shortest_label(value: Column, kind: str) -> Column:
    """The fewest digits that read back as the same ``kind`` (float or double), without an exponent."""
    number = {"float": np.float32, "double": np.float64}[kind]

    @F.arrow_udf("string")
    def label(values: pa.Array) -> pa.Array:
        texts = [None if v is None else np.format_float_positional(number(v), trim="-") for v in values.to_pylist()]
        return pa.array(texts, pa.string())

    return label(value.cast(kind))


def _with_views(rows: DataFrame, views: DataFrame, *settings: str) -> DataFrame:
    """Each row with every saved view of its run; rows of runs without a view stay, with nulls."""
    chosen = views.select(F.col("run_id").alias("view_run"), "view_id", *settings)
    return rows.join(chosen, F.col("run_id") == F.col("view_run"), "left").drop("view_run")


def scan_time_labels(scans: DataFrame, views: DataFrame) -> DataFrame:
    """One row per scan and saved view of its run: the time's ``label`` and ``full_label``.

    Runs without a view use seconds with two decimals.  A null time has null labels.
    """
    rows = _with_views(scans.select("run_id", "rt_ms"), views, "time_unit", "time_precision")
    unit = F.coalesce("time_unit", F.lit(DEFAULT_TIME_UNIT))
    precision = F.coalesce("time_precision", F.lit(DEFAULT_TIME_PRECISION))
    divisor = F.coalesce(*[F.when(unit == name, F.lit(float(ms))) for name, ms in TIME_UNITS.items()])
    value = F.col("rt_ms").cast("double") / divisor
    return rows.select(
        "view_id",
        "run_id",
        "rt_ms",
        unit.alias("time_unit"),
        precision.alias("time_precision"),
        exact_label(value, precision).alias("label"),
        shortest_label(value, "double").alias("full_label"),
    )


def mz_labels(scans: DataFrame, views: DataFrame) -> DataFrame:
    """One row per peak and saved view of its run: the m/z's ``label`` and ``full_label``.

    Runs without a view use one decimal.  A null m/z reads ``null``.
    """
    peaks = scans.select("run_id", "rt_ms", F.explode("spectrum.mz").alias("mz"))
    # The labels of the full value don't depend on the views, so they are made before the join.
    peaks = peaks.withColumn("full_label", F.coalesce(shortest_label(F.col("mz"), "float"), F.lit("null")))
    rows = _with_views(peaks, views, "mz_precision")
    precision = F.coalesce("mz_precision", F.lit(DEFAULT_MZ_PRECISION))
    return rows.select(
        "view_id",
        "run_id",
        "rt_ms",
        "mz",
        precision.alias("mz_precision"),
        F.coalesce(exact_label(F.col("mz"), precision), F.lit("null")).alias("label"),
        "full_label",
    )
