"""The run views: the four table shapes under the view settings, with row positions.

:func:`view` serves all sixteen combinations of the four settings (drop empty
scans, normalize, sort axis, explode).  Every view carries ``idx``, the 0-based
position of each row within its run in the view's sort order, so a caller can
page or sort without collecting anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.chromatograms import binned_peaks, build_eic, eic_summary
from ..operators.scans import (
    SUMMARY_COLUMNS,
    drop_empty_scans,
    explode_peaks,
    normalize_signal,
    scale_signal,
    scale_spectrum,
    scan_summary,
)
from .indexing import BUCKET_ROWS, TIME_BUCKET_MS, exactly, index_by_steps, index_by_time, index_within, ordinal, rank_small_groups
from .joins import DEFAULT_BROADCAST_ROWS, join_side

TIME_ORDER = ("rt_ms", "mz", "signal")
MZ_ORDER = ("mz", "rt_ms", "signal")
SCAN_ORDER = ("rt_ms", *SUMMARY_COLUMNS)


def view_scans_by_time(scans: DataFrame, wanted: DataFrame | None = None) -> DataFrame:
    """Every scan with its six measures and ``idx`` in time order within its run.

    Ties on time are broken by the measures, all ascending with nulls first.
    ``wanted`` limits the work to the scans near some positions, see :func:`index_by_time`.
    """
    return index_by_time(scan_summary(scans), ["run_id"], SCAN_ORDER, wanted=wanted)


def view_norm_scans_by_time(scans: DataFrame) -> DataFrame:
    """The default view of run-normalized scans, in one pass over the data.

    The run maxima come out of the time-bucket count aggregate that numbers
    the rows, so no separate pass over the signals is needed.
    """
    return index_by_time(
        scans,
        ["run_id"],
        SCAN_ORDER,
        group_max=("__run_max", F.array_max("spectrum.signal")),
        prepare=lambda rows: scan_summary(scale_spectrum(rows, "__run_max")),
        then=F.array_size("spectrum"),
    )


def view_norm_peaks_by_time(scans: DataFrame) -> DataFrame:
    """Run-normalized peak table in time order, in one pass over the data."""
    return index_by_time(
        explode_peaks(scans),
        ["run_id"],
        TIME_ORDER,
        group_max=("__run_max", F.col("signal")),
        prepare=lambda rows: scale_signal(rows, "__run_max"),
    )


def view_peaks(scans: DataFrame, sort: str = "time") -> DataFrame:
    """Peak table with ``idx`` by time (``rt_ms, mz, signal``) or by unrounded m/z.

    Either way the rows are counted in buckets first, then shuffled once.
    """
    return with_row_index(explode_peaks(scans), sort)


def index_by_mz(peaks: DataFrame, name: str = "idx", bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Peaks numbered by m/z within their run.

    Ranges of m/z are narrowed where they hold many peaks, down to a single value.  One value
    can recur in every scan of a run, so it is split further by time.
    """
    mz, time = F.col("mz"), F.col("rt_ms")
    steps = [
        ordinal(mz / F.lit(128)),
        ordinal(mz),
        ordinal(mz * F.lit(64)),
        exactly("mz"),
        ordinal(time / F.lit(TIME_BUCKET_MS)),
        exactly("rt_ms"),
        ordinal(F.col("signal")),
    ]
    return index_by_steps(peaks, ["run_id"], MZ_ORDER, steps, name, bucket_rows)


def view_eics_by_mz(scans: DataFrame) -> DataFrame:
    """EICs with measures and ``idx``, the bin's position within its run (null first).

    A run has at most one row per whole-number mass, so positions come from a
    window over the bins alone; the point lists never meet in one task.
    """
    return rank_small_groups(eic_summary(build_eic(scans)), ["run_id"], ["mz"])


def view_norm_eics_by_mz(scans: DataFrame) -> DataFrame:
    """Chromatograms of run-normalized signals with measures and ``idx``.

    The lists are built from raw signals, each bin also keeping its largest
    signal over all its peaks (null times included).  One window over the bins
    gives both the run's maximum and the bin positions, and each point's signal
    is then divided by that maximum; points whose quotient is null are dropped.
    Dividing by a positive maximum keeps the points' order, so the lists stay
    sorted by time then signal.
    """
    peaks = binned_peaks(explode_peaks(scans))
    point = F.when(F.col("rt_ms").isNotNull() & F.col("signal").isNotNull(), F.struct("rt_ms", "signal"))
    raw = peaks.groupBy("run_id", "mz").agg(
        F.sort_array(F.collect_list(point)).alias("eic"), F.max("signal").alias("bin_max")
    )
    ranked = rank_small_groups(raw, ["run_id"], ["mz"], maxima={"run_max": "bin_max"})
    scaled = F.filter(
        F.transform(
            "eic",
            lambda p: F.struct(
                p["rt_ms"].alias("rt_ms"),
                F.try_divide(p["signal"].cast("double"), F.col("run_max").cast("double")).cast("float").alias("signal"),
            ),
        ),
        lambda p: p["signal"].isNotNull(),
    )
    measured = eic_summary(ranked.select("run_id", "mz", scaled.alias("eic"), "idx"))
    return measured.select(*[c for c in measured.columns if c != "idx"], "idx")


def view(
    scans: DataFrame,
    *,
    filter_null: bool = False,
    normalize: bool = False,
    sort: str = "time",
    explode: bool = False,
) -> DataFrame:
    """One view of the scans under the four settings.

    ``filter_null`` drops empty scans first, ``normalize`` then scales signals to
    each run's maximum.  ``sort="time"`` gives scans with measures, or peaks when
    ``explode``; ``sort="mz"`` gives EICs with measures, or peaks by m/z when
    ``explode``.
    """
    if sort not in ("time", "mz"):
        raise ValueError("sort must be 'time' or 'mz'")
    if filter_null:
        scans = drop_empty_scans(scans)
    if normalize and sort == "mz" and not explode:
        return view_norm_eics_by_mz(scans)
    if normalize and sort == "time":
        return view_norm_peaks_by_time(scans) if explode else view_norm_scans_by_time(scans)
    if normalize:
        scans = normalize_signal(scans)
    if explode:
        return view_peaks(scans, sort)
    if sort == "time":
        return view_scans_by_time(scans)
    return view_eics_by_mz(scans)


def sort_by_time(df: DataFrame) -> DataFrame:
    """Order rows by run, then time, then the remaining peak keys, nulls first."""
    keys = ["run_id", *[c for c in TIME_ORDER if c in df.columns]]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys])


def sort_by_mz(df: DataFrame) -> DataFrame:
    """Order rows by run, then m/z, then the remaining peak keys, nulls first."""
    keys = ["run_id", *[c for c in MZ_ORDER if c in df.columns]]
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys])


def with_row_index(df: DataFrame, sort: str = "time", name: str = "idx") -> DataFrame:
    """Add the 0-based position of each row within its run's sorted view.

    Scans sort by time then their measures, peaks by ``rt_ms, mz, signal`` or
    ``mz, rt_ms, signal``, and EICs by their bin.
    """
    if "eic" in df.columns:
        return rank_small_groups(df, ["run_id"], ["mz"], name)
    if "spectrum" in df.columns:
        keys = [c for c in SCAN_ORDER if c in df.columns]
        return index_by_time(df, ["run_id"], keys, name)
    if sort == "time":
        return index_by_time(df, ["run_id"], TIME_ORDER, name)
    return index_by_mz(df, name)


def _run_starts(counts: DataFrame) -> DataFrame:
    """First global position of each run, runs in binary string order (one row per run).

    A running total over the range-sorted run table, so no single task ever
    holds the whole table.
    """
    return index_within(counts, [], ["run_id"], "start", weight="n")


def _overlapping(starts: DataFrame, offset: int, size: int) -> DataFrame:
    return starts.where(
        (F.col("start") < F.lit(offset + size)) & (F.col("start") + F.col("n") > F.lit(offset))
    ).select("run_id", "start")


def _place(viewed: DataFrame, offset: int, size: int) -> DataFrame:
    pos = (F.col("start") + F.col("idx")).cast("long")
    out = viewed.withColumn("pos", pos).where(
        (F.col("pos") >= F.lit(offset)) & (F.col("pos") < F.lit(offset + size))
    )
    return out.select("pos", *[c for c in out.columns if c not in ("pos", "start")])


def page(
    view_df: DataFrame, offset: int, size: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """A contiguous slice of any view carrying ``run_id`` and ``idx``.

    Rows are ordered by ``run_id`` (binary string order) then ``idx``; the slice
    holds global positions ``offset .. offset+size-1``, given as ``pos``.  The
    one-row-per-run size table is the only thing ordered globally.
    """
    counts = view_df.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    hit = _overlapping(_run_starts(counts), offset, size)
    return _place(join_side(view_df, hit, ["run_id"], "inner", max_broadcast_rows), offset, size)


def scan_table_page(
    scans: DataFrame, offset: int, size: int, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """One page of the default scan table, viewing only the scans near the page.

    Run sizes come from a partial aggregate over the scans.  Only the runs whose rows reach
    the page are counted by time, and only their time buckets that reach it are
    summarized and ordered.
    """
    counts = scans.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    hit = _overlapping(_run_starts(counts), offset, size)
    chosen = join_side(scans, hit.select("run_id"), ["run_id"], "left_semi", max_broadcast_rows)
    wanted = hit.select("run_id", (F.lit(offset) - F.col("start")).alias("lo"), (F.lit(offset + size) - F.col("start")).alias("hi"))
    viewed = join_side(view_scans_by_time(chosen, wanted), hit, ["run_id"], "inner", max_broadcast_rows)
    return _place(viewed, offset, size)
