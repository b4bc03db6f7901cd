"""Operators on Scans: filtering, flattening, normalizing, regrouping, summaries.

All are plain ``DataFrame -> DataFrame`` functions over many runs at once; every
grouping, maximum and join is keyed by ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import signal_total
from ..plans.joins import DEFAULT_BROADCAST_ROWS, join_side

SUMMARY_COLUMNS = ("peak_count", "mz_min", "mz_max", "signal_min", "signal_max", "signal_sum")


def _signal_is_float(df: DataFrame, array_col: str) -> bool:
    element = df.schema[array_col].dataType.elementType
    return isinstance(element["signal"].dataType, T.FractionalType)


def drop_empty_scans(scans: DataFrame) -> DataFrame:
    """Keep scans whose spectrum has at least one element; empty and null spectra go.

    The time is not tested, so a scan with a null time but a non-empty spectrum stays.
    """
    return scans.where(F.array_size("spectrum") > 0)


def explode_peaks(scans: DataFrame) -> DataFrame:
    """Scans -> Peaks: one row per element, one null-peak row for an empty or null spectrum."""
    keep = [c for c in scans.columns if c != "spectrum"]
    return scans.select(*keep, F.inline_outer("spectrum"))


def run_signal_maxima(scans: DataFrame) -> DataFrame:
    """Largest signal of each run over all its scans (null when it has none)."""
    return scans.groupBy("run_id").agg(F.max(F.array_max("spectrum.signal")).alias("run_max"))


def scale_spectrum(scans: DataFrame, run_max: str) -> DataFrame:
    """Divide each signal of ``spectrum`` by the column ``run_max`` (double, stored as float).

    The quotient is null when the signal is null or the divisor is 0 or null.
    """
    divisor = F.col(run_max).cast("double")
    spectrum = F.transform(
        "spectrum",
        lambda p: F.struct(
            p["mz"].alias("mz"),
            F.try_divide(p["signal"].cast("double"), divisor).cast("float").alias("signal"),
        ),
    )
    return scans.withColumn("spectrum", spectrum)


def scale_signal(peaks: DataFrame, run_max: str) -> DataFrame:
    """Divide each peak's ``signal`` by the column ``run_max``, as :func:`scale_spectrum` does."""
    quotient = F.try_divide(F.col("signal").cast("double"), F.col(run_max).cast("double"))
    return peaks.withColumn("signal", quotient.cast("float"))


def normalize_signal(scans: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Divide every signal by the largest signal of its whole run; signals become floats.

    The quotient is taken in double and stored as float.  It is null when the
    signal is null or the run's maximum is 0 or null.  Rows, times, m/z values,
    element order and empty or null spectra are all kept.

    The maxima form a one-row-per-run table that is joined back (broadcast
    when its measured size allows), so the peaks themselves are never shuffled.
    """
    with_max = join_side(scans, run_signal_maxima(scans), ["run_id"], "left", max_broadcast_rows)
    return scale_spectrum(with_max, "run_max").select(*scans.columns)


def nest_peaks(peaks: DataFrame) -> DataFrame:
    """Peaks -> Scans: one spectrum per (run, time); scans sharing a time merge.

    Elements with m/z or signal present are kept, repeats included, sorted by
    m/z then signal with nulls first.  A group with none gets an empty spectrum.
    A null time forms one group per run.
    """
    present = F.col("mz").isNotNull() | F.col("signal").isNotNull()
    element = F.when(present, F.struct("mz", "signal"))
    return peaks.groupBy("run_id", "rt_ms").agg(
        F.sort_array(F.collect_list(element)).alias("spectrum")
    )


def scan_summary(scans: DataFrame) -> DataFrame:
    """Add the six per-scan measures; rows are never merged and need no shuffle.

    ``peak_count`` counts elements; the m/z and signal ranges ignore nulls and
    are null when nothing remains; ``signal_sum`` (the total ion current) is the
    total of non-null signals, 0 for an empty spectrum.  A null spectrum gives
    all six null.  ``signal_sum`` is a long for raw and a double for normalized
    signals.
    """
    floating = _signal_is_float(scans, "spectrum")
    return scans.withColumns(
        {
            "peak_count": F.array_size("spectrum").cast("long"),
            "mz_min": F.array_min("spectrum.mz"),
            "mz_max": F.array_max("spectrum.mz"),
            "signal_min": F.array_min("spectrum.signal"),
            "signal_max": F.array_max("spectrum.signal"),
            "signal_sum": signal_total(F.col("spectrum.signal"), floating),
        }
    )


def scan_totals(scans: DataFrame, min_total: int | None = None, percent: bool = False) -> DataFrame:
    """Total ion chromatogram: ``(run_id, rt_ms, total)`` per scan.

    ``total`` is the sum of the scan's non-null signals (0 when empty, null when
    the spectrum is null), times 100 when ``percent`` is set.  With
    ``min_total`` only scans whose total reaches it are kept.
    """
    total = signal_total(F.col("spectrum.signal"), _signal_is_float(scans, "spectrum"))
    if percent:
        total = total * F.lit(100)
    out = scans.select("run_id", "rt_ms", total.alias("total"))
    if min_total is not None:
        out = out.where(F.col("total") >= F.lit(min_total))
    return out


def base_peak(scans: DataFrame) -> DataFrame:
    """Base peak chromatogram: per scan, the strongest signal and the smallest m/z carrying it."""
    with_max = scans.withColumn("base_signal", F.array_max("spectrum.signal"))
    strongest = F.filter("spectrum", lambda p: p["signal"] == F.col("base_signal"))
    return with_max.select(
        "run_id",
        "rt_ms",
        F.array_min(strongest["mz"]).alias("base_mz"),
        "base_signal",
    )


def valid_windows(windows: DataFrame) -> DataFrame:
    """Zoom windows with both bounds set and ``lo <= hi``, widened to whole milliseconds."""
    return windows.where(
        F.col("lo_ms").isNotNull() & F.col("hi_ms").isNotNull() & (F.col("lo_ms") <= F.col("hi_ms"))
    ).select(
        "window_id",
        "run_id",
        F.floor("lo_ms").alias("lo_i"),
        F.ceil("hi_ms").alias("hi_i"),
    )


# Width, in ms, of the time buckets that spread a large run over many join keys.
TIME_BUCKET_MS = 60_000


def filter_time_range(scans: DataFrame, windows: DataFrame, bucket_ms: int = TIME_BUCKET_MS) -> DataFrame:
    """Scans inside each zoom window: ``floor(lo_ms) <= rt_ms <= ceil(hi_ms)``, same run.

    One row per (window, scan) with the window's id in front.  Windows with a
    null bound or ``lo > hi`` select nothing; scans with a null time are never
    selected.

    A range join: each window is cut into fixed time buckets (clamped to its
    run's time span) and joined on ``(run_id, bucket)``, so a scan meets only the
    windows near its time and a long run is spread across many join keys.
    """
    win = valid_windows(windows).withColumnRenamed("run_id", "w_run_id")
    timed = scans.where(F.col("rt_ms").isNotNull())
    in_range = (F.col("rt_ms") >= F.col("lo_i")) & (F.col("rt_ms") <= F.col("hi_i"))
    spans = timed.groupBy("run_id").agg(F.min("rt_ms").alias("t0"), F.max("rt_ms").alias("t1"))
    cut = win.join(spans.withColumnRenamed("run_id", "w_run_id"), "w_run_id").where(
        (F.col("hi_i") >= F.col("t0")) & (F.col("lo_i") <= F.col("t1"))
    )
    lo_b = F.floor(F.greatest("lo_i", "t0") / F.lit(bucket_ms))
    hi_b = F.floor(F.least("hi_i", "t1") / F.lit(bucket_ms))
    cut = cut.withColumn("w_bucket", F.explode(F.sequence(lo_b, hi_b))).drop("t0", "t1")
    bucketed = timed.withColumn("bucket", F.floor(F.col("rt_ms") / F.lit(bucket_ms)))
    joined = bucketed.join(
        cut, (F.col("run_id") == F.col("w_run_id")) & (F.col("bucket") == F.col("w_bucket")) & in_range
    )
    return joined.select("window_id", *scans.columns)


def spectrum_at(
    scans: DataFrame, picks: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Peaks of requested scans: ``(run_id, rt_ms, idx, mz, signal)`` in stored order.

    A scan is requested when a pick names exactly its run id and time; several
    picks give it once, a null time matches nothing.  ``signal`` is a double.
    """
    wanted = picks.where(F.col("rt_ms").isNotNull()).select("run_id", "rt_ms").distinct()
    chosen = join_side(scans, wanted, ["run_id", "rt_ms"], "left_semi", max_broadcast_rows)
    return chosen.select(
        "run_id", "rt_ms", F.posexplode("spectrum").alias("idx", "p")
    ).select(
        "run_id",
        "rt_ms",
        F.col("idx").cast("int"),
        F.col("p.mz").alias("mz"),
        F.col("p.signal").cast("double").alias("signal"),
    )
