"""Extracted ion chromatograms (EICs): building, measuring and drilling into them.

An EIC groups the peaks of a run by whole-number m/z (the bin) into the
time-ordered list of ``(rt_ms, signal)`` points where that mass was seen.  Two
peaks of one scan in one bin stay two points, and missing times are not filled
with zeros.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import nominal_mass, signal_total
from ..plans.indexing import index_by_time
from ..plans.joins import DEFAULT_BROADCAST_ROWS, join_side
from ..schema import empty_eic
from .scans import explode_peaks

EIC_MEASURES = ("point_count", "rt_ms_min", "rt_ms_max", "signal_min", "signal_max", "signal_sum")


def _complete() -> F.Column:
    return F.col("rt_ms").isNotNull() & F.col("signal").isNotNull()


def binned_peaks(peaks: DataFrame, group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Peaks with ``mz`` replaced by its whole-number bin; a null m/z is its own bin."""
    keep = [c for c in peaks.columns if c != "mz"]
    return peaks.select(*keep, nominal_mass("mz").alias("mz")).select(*group, "mz", "rt_ms", "signal")


def eics_from_peaks(peaks: DataFrame, group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """Peaks -> EICs: one row per (group, bin) with its points sorted by time then signal.

    Points need both a time and a signal; a bin whose peaks lack them gets an
    empty list.  Repeated peaks give repeated points.
    """
    point = F.when(_complete(), F.struct("rt_ms", "signal"))
    return binned_peaks(peaks, group).groupBy(*group, "mz").agg(
        F.sort_array(F.collect_list(point)).alias("eic")
    )


def build_eic(scans: DataFrame) -> DataFrame:
    """Scans -> EICs over every peak, empty scans included.

    A run with empty or null spectra has a null-m/z row with an empty list,
    from the placeholder peaks that :func:`explode_peaks` leaves for them.
    """
    return eics_from_peaks(explode_peaks(scans))


def eic_summary(eics: DataFrame) -> DataFrame:
    """Add point count, time range, signal range and signal total to each EIC.

    Ranges are null and the total 0 when there are no points.  The total is a
    long for raw and a double for normalized signals.
    """
    element = eics.schema["eic"].dataType.elementType
    floating = isinstance(element["signal"].dataType, T.FractionalType)
    return eics.withColumns(
        {
            "point_count": F.array_size("eic").cast("long"),
            "rt_ms_min": F.array_min("eic.rt_ms"),
            "rt_ms_max": F.array_max("eic.rt_ms"),
            "signal_min": F.array_min("eic.signal"),
            "signal_max": F.array_max("eic.signal"),
            "signal_sum": F.coalesce(signal_total(F.col("eic.signal"), floating), F.lit(0)),
        }
    )


def eic_summary_flat(peaks: DataFrame, group: tuple[str, ...] = ("run_id",)) -> DataFrame:
    """EIC measures per (group, bin) straight from peaks, without building point lists.

    Equal to :func:`eic_summary` without its list column, but planned as a
    partial-then-final hash aggregate, so a long run never has to fit its
    chromatograms into one row.
    """
    ok = _complete()
    return binned_peaks(peaks, group).groupBy(*group, "mz").agg(
        F.count(F.when(ok, F.lit(1))).alias("point_count"),
        F.min(F.when(ok, F.col("rt_ms"))).alias("rt_ms_min"),
        F.max(F.when(ok, F.col("rt_ms"))).alias("rt_ms_max"),
        F.min(F.when(ok, F.col("signal"))).alias("signal_min"),
        F.max(F.when(ok, F.col("signal"))).alias("signal_max"),
        F.coalesce(F.sum(F.when(ok, F.col("signal"))), F.lit(0)).cast("long").alias("signal_sum"),
    )


# Width, in ms, of the time buckets in which a chromatogram's points are counted.
POINT_BUCKET_MS = 600_000
# Points that one task sorts, on average: a few hundred MB, twice that where the buckets are joined by sorting.
TASK_POINTS = 250_000


def eic_points(peaks: DataFrame) -> DataFrame:
    """Points of every chromatogram with m/z, one row each: ``(run_id, mz, idx, rt_ms, signal)``.

    ``peaks`` carry their bin as ``mz`` (see :func:`binned_peaks`).  ``idx`` is the point's
    position by time then signal, counted without gathering a chromatogram.
    """
    points = peaks.where(_complete() & F.col("mz").isNotNull())
    # As text, a bin is dealt out by the value that the window groups by; Spark rewrites floats first.
    named = points.withColumn("bin", (F.col("mz") + F.lit(0.0)).cast("string"))  # -0.0 is 0.0
    placed = index_by_time(
        named, ["run_id", "bin"], ["rt_ms", "signal"], bucket_ms=POINT_BUCKET_MS, task_rows=TASK_POINTS
    )
    return placed.select("run_id", "mz", "idx", "rt_ms", "signal")


def eic_at(
    scans: DataFrame, picks: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Points of requested chromatograms: ``(run_id, mz, idx, rt_ms, signal)``.

    A chromatogram is requested when a pick names exactly its run id and bin.
    The picks filter the peaks before any point is placed.
    """
    wanted = picks.where(F.col("mz").isNotNull()).select("run_id", "mz").distinct()
    peaks = binned_peaks(explode_peaks(scans))
    return eic_points(join_side(peaks, wanted, ["run_id", "mz"], "left_semi", max_broadcast_rows))


def explode_points(eics: DataFrame) -> DataFrame:
    """One row per point with its 0-based position in the list."""
    keep = [c for c in eics.columns if c != "eic"]
    return eics.select(*keep, F.posexplode("eic").alias("idx", "p")).select(
        *keep,
        F.col("idx").cast("int"),
        F.col("p.rt_ms").alias("rt_ms"),
        F.col("p.signal").alias("signal"),
    )


def clean_traces(traces: DataFrame) -> DataFrame:
    """Directly recorded chromatograms with only complete points, in time then signal order.

    A null list becomes empty; rows are never merged, so a repeated
    (run_id, mz) trace stays two rows.
    """
    element = traces.schema["eic"].dataType.elementType
    kept = F.filter(
        F.coalesce(F.col("eic"), empty_eic(element)),
        lambda p: p["rt_ms"].isNotNull() & p["signal"].isNotNull(),
    )
    keep = [c for c in traces.columns if c != "eic"]
    return traces.select(*keep, F.sort_array(kept).alias("eic"))


#: A peak ends where the signal falls below this part of its highest one.
PEAK_EDGE = 10


def quantify_traces(traces: DataFrame) -> DataFrame:
    """The main peak of each recorded chromatogram: ``apex_ms``, ``apex_signal``, ``start_ms``, ``end_ms``, ``area``.

    The apex is the first of the highest points.  The peak reaches from it to both sides
    as long as no signal is below a tenth of the apex's.  ``area`` lies under the straight
    lines between the peak's points, in signal times seconds.  Traces without points have
    null measures; repeated traces stay separate.
    """
    cleaned = clean_traces(traces).withColumn("apex_signal", F.expr("array_max(eic.signal)"))
    cleaned = cleaned.withColumn("apex", F.expr("array_position(eic.signal, apex_signal)"))
    # Places, from 1, of the points too low to belong to the peak.
    places = F.transform("eic", lambda p, i: F.when(p["signal"].cast("bigint") * PEAK_EDGE < F.col("apex_signal"), i + 1))
    low = cleaned.withColumn("low", places)
    first = F.coalesce(F.array_max(F.filter("low", lambda i: i < F.col("apex"))), F.lit(0)) + 1
    last = F.coalesce(F.array_min(F.filter("low", lambda i: i > F.col("apex"))), F.size("eic") + 1) - 1
    peak = low.withColumn("peak", F.slice("eic", first, last - first + 1))
    # Twice the area between each point and the one before it, in whole numbers.
    strips = F.expr(
        "transform(peak, (p, i) -> if(i = 0, 0L, (cast(p.rt_ms as bigint) - peak[i - 1].rt_ms) * (cast(p.signal as bigint) + peak[i - 1].signal)))"
    )
    return peak.select(
        "run_id",
        "mz",
        F.try_element_at("eic", F.col("apex").cast("int")).getField("rt_ms").alias("apex_ms"),
        "apex_signal",
        F.expr("array_min(peak.rt_ms)").alias("start_ms"),
        F.expr("array_max(peak.rt_ms)").alias("end_ms"),
        F.when(F.size("eic") > 0, F.aggregate(strips, F.lit(0).cast("bigint"), lambda total, strip: total + strip) / 2000).alias("area"),
    )


def trace_picks(
    traces: DataFrame, picks: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Points of requested recorded traces: every trace whose run id and m/z equal a pick's."""
    wanted = picks.where(F.col("mz").isNotNull()).select("run_id", "mz").distinct()
    chosen = join_side(clean_traces(traces), wanted, ["run_id", "mz"], "left_semi", max_broadcast_rows)
    return explode_points(chosen.select("run_id", "mz", "eic"))
