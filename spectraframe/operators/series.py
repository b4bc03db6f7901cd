"""Plot-ready tables: bars per peak, lines per chromatogram and stacked bar bases."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import float_label
from ..plans.indexing import join_buckets, time_bucket
from .chromatograms import binned_peaks, clean_traces, eic_points
from .scans import explode_peaks


def bar_series(scans: DataFrame) -> DataFrame:
    """One bar per peak: x = scan time, y = signal (doubles), label = shortest m/z text.

    Time and signal come from the same row.  Empty and null spectra give no bars;
    extra leading columns (such as a window id) are kept.
    """
    keep = [c for c in scans.columns if c not in ("rt_ms", "spectrum")]
    return scans.select(*keep, "rt_ms", F.inline("spectrum")).select(
        *keep,
        F.col("rt_ms").cast("double").alias("x"),
        F.col("signal").cast("double").alias("y"),
        float_label("mz").alias("label"),
    )


def line_points(eics: DataFrame) -> DataFrame:
    """One row per point of each series with m/z: ``idx``, ``x`` = time, ``y`` = signal."""
    keep = [c for c in eics.columns if c != "eic"]
    return (
        eics.where(F.col("mz").isNotNull())
        .select(*keep, F.posexplode("eic").alias("idx", "p"))
        .select(
            *keep,
            F.col("idx").cast("int"),
            F.col("p.rt_ms").cast("double").alias("x"),
            F.col("p.signal").cast("double").alias("y"),
        )
    )


def eic_line_series(scans: DataFrame) -> DataFrame:
    """Lines of the scans' chromatograms: ``idx``, ``x`` = time, ``y`` = signal; null m/z is dropped."""
    return eic_points(binned_peaks(explode_peaks(scans))).select(
        "run_id", "mz", "idx", F.col("rt_ms").cast("double").alias("x"), F.col("signal").cast("double").alias("y")
    )


def trace_line_series(traces: DataFrame) -> DataFrame:
    """Lines of recorded traces, points cleaned; a repeated trace gives two series."""
    return line_points(clean_traces(traces).select("run_id", "mz", "eic"))


def stacked_series(peaks: DataFrame) -> DataFrame:
    """Each peak's stacking base: the signal total of the peaks drawn below it.

    Peaks of one run and time (repeated scans together, null time as one group)
    are ordered by m/z then signal with nulls first; null signals count 0 and
    the first base is 0.  The window holds one scan time of a run.  Peaks without a
    time, which may be a whole run, are spread by whole mass, and each mass starts
    from the total of those below it.
    """
    signal = F.coalesce(F.col("signal"), F.lit(0)).cast("long")
    placed = peaks.select(
        "run_id", "rt_ms", "mz", "signal", time_bucket(["run_id"], F.col("rt_ms"), F.col("mz")).alias("__bucket")
    )
    totals = placed.where(F.col("rt_ms").isNull()).groupBy("__bucket").agg(F.sum(signal).alias("total"))
    lighter = Window.partitionBy("__bucket.run_id").orderBy("__bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("__bucket", F.sum("total").over(lighter).alias("start"))
    within = (
        Window.partitionBy("__bucket")
        .orderBy(F.col("mz").asc_nulls_first(), F.col("signal").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    below = F.coalesce(F.sum(signal).over(within), F.lit(0)) + F.coalesce("start", F.lit(0))
    return join_buckets(placed, starts, "left").select("run_id", "rt_ms", "mz", "signal", below.cast("long").alias("base"))
