"""Report tables: labelled scan, EIC and peak tables, run overviews and data checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import (
    first_item,
    format_mz,
    format_time,
    last_item,
    list_preview,
    nominal_mass,
    null_as_text,
    signal_total,
)
from ..plans.indexing import rank_small_groups
from ..schema import chosen_spectrum
from .chromatograms import binned_peaks
from .scans import explode_peaks, scan_summary, scan_totals

# Register size of the distinct-count sketch: 2**14 buckets, about 0.8% error.
HLL_LG_K = 14
TIC_QUANTILES = (0.25, 0.5, 0.75)
# Rank accuracy of the approximate quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def scan_table_report(view: DataFrame) -> DataFrame:
    """Labelled rows of the default scan table (a :func:`view_scans_by_time` result).

    Times in seconds and minutes with 2 decimals; previews of the m/z labels and
    signals of each spectrum, formatting only its first and last peak.
    """
    n = F.array_size("spectrum")
    first, last = first_item("spectrum"), last_item("spectrum")
    return view.select(
        "run_id",
        "rt_ms",
        "idx",
        format_time("rt_ms", "second", 2).alias("time_s"),
        format_time("rt_ms", "minute", 2).alias("time_min"),
        list_preview(n, format_mz(first["mz"]), format_mz(last["mz"])).alias("mz_preview"),
        list_preview(n, null_as_text(first["signal"]), null_as_text(last["signal"])).alias(
            "signal_preview"
        ),
        "peak_count",
        "signal_sum",
    )


def eic_table_report(scans: DataFrame) -> DataFrame:
    """Labelled rows of the scans' chromatogram table, with each one's position by m/z.

    The previews need only the first and last point, so no point list is built.
    """
    complete = F.col("rt_ms").isNotNull() & F.col("signal").isNotNull()
    # Time and signal in one number that sorts like the points: hash aggregation can keep its extremes.
    point = F.when(complete, F.shiftleft(F.col("rt_ms").cast("long"), 32) + F.col("signal") + F.lit(2**31))
    rows = binned_peaks(explode_peaks(scans)).groupBy("run_id", "mz").agg(
        F.count(point).alias("point_count"),
        F.min(point).alias("first"),
        F.max(point).alias("last"),
        F.coalesce(F.sum(F.when(complete, F.col("signal"))), F.lit(0)).cast("long").alias("signal_sum"),
    )
    times = [format_time(F.shiftright(end, 32).cast("int")) for end in ("first", "last")]
    signals = [null_as_text((F.col(end).bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int")) for end in ("first", "last")]
    return rank_small_groups(rows, ["run_id"], ["mz"]).select(
        "run_id",
        "mz",
        format_mz("mz", 1).alias("mz_label"),
        "idx",
        list_preview(F.col("point_count"), *times).alias("time_preview"),
        list_preview(F.col("point_count"), *signals).alias("signal_preview"),
        "point_count",
        "signal_sum",
    )


def peak_table_report(view: DataFrame) -> DataFrame:
    """Labelled rows of the peak table by time (a peaks view sorted by time)."""
    return view.select(
        "run_id",
        "rt_ms",
        "mz",
        "signal",
        "idx",
        format_time("rt_ms", "second", 2).alias("time_s"),
        format_time("rt_ms", "minute", 2).alias("time_min"),
        format_mz("mz", 1).alias("mz_label"),
    )


def _distinct_bins(scans: DataFrame) -> DataFrame:
    """(run_id, bin) for every non-null peak bin, one row per scan and bin."""
    bins = F.array_distinct(F.transform("spectrum.mz", lambda m: nominal_mass(m)))
    return scans.select("run_id", F.explode(bins).alias("bin")).where(F.col("bin").isNotNull())


def run_overview(scans: DataFrame) -> DataFrame:
    """One line per run: scans, empty scans, peaks, time range, strongest and total signal, masses.

    ``masses`` counts the distinct non-null whole-number bins.  Both parts are
    partial-then-final aggregates, so no run is ever gathered into one task.
    """
    size = F.array_size("spectrum")
    per_run = scans.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.count(F.when(F.coalesce(size, F.lit(0)) == 0, F.lit(1))).alias("empty_scans"),
        F.coalesce(F.sum(size), F.lit(0)).cast("long").alias("peaks"),
        F.min("rt_ms").alias("rt_ms_min"),
        F.max("rt_ms").alias("rt_ms_max"),
        F.max(F.array_max("spectrum.signal")).alias("signal_max"),
        F.coalesce(F.sum(signal_total(F.col("spectrum.signal"))), F.lit(0)).cast("long").alias("signal_sum"),
    )
    masses = (
        _distinct_bins(scans).distinct().groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("masses"))
        .withColumnRenamed("run_id", "m_run_id")
    )
    joined = per_run.join(masses, F.col("run_id").eqNullSafe(F.col("m_run_id")), "left")
    return joined.select(
        *per_run.columns, F.coalesce(F.col("masses"), F.lit(0)).cast("long").alias("masses")
    )


def approx_distinct_masses(scans: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Approximate distinct whole-number masses per run, from mergeable HLL sketches.

    Each task folds its peaks into one sketch per run and only the sketches are
    shuffled.  The sketch counts exactly while small (well above 100 values).  Runs
    whose spectra are all empty or missing have 0 masses.
    """
    bins = F.array_distinct(F.transform("spectrum.mz", lambda m: nominal_mass(m)))
    return scans.select("run_id", F.explode_outer(bins).alias("bin")).groupBy("run_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("bin").cast("string"), lg_k))
        .cast("long")
        .alias("masses_approx")
    )


def approx_tic_quantiles(
    scans: DataFrame,
    quantiles: tuple[float, ...] = TIC_QUANTILES,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Approximate quartiles of each run's per-scan total ion current (null totals ignored)."""
    totals = scan_totals(scans).where(F.col("total").isNotNull())
    q = F.percentile_approx("total", list(quantiles), accuracy)
    out = totals.groupBy("run_id").agg(q.alias("q"))
    names = [f"q{round(x * 100)}" for x in quantiles]
    return out.select(
        "run_id", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(names)]
    )


def scan_quality_report(imports: DataFrame) -> DataFrame:
    """Per-run data quality counts over raw imports (either spectrum layout)."""
    chosen = chosen_spectrum(imports)
    cur = F.col("MassSpectrum") if "MassSpectrum" in imports.columns else F.lit(None)
    old = F.col("Masspectrum") if "Masspectrum" in imports.columns else F.lit(None)

    def count_missing(field: str) -> F.Column:
        return F.array_size(F.filter(chosen, lambda p: p[field].isNull()))

    base = imports.select(
        "run_id",
        F.col("RetentionTime").alias("rt"),
        (cur.isNull() & old.isNull()).alias("no_spectrum"),
        (F.array_size(chosen) == 0).alias("empty"),
        (cur.isNull() & old.isNotNull()).alias("legacy"),
        count_missing("MassToCharge").alias("n_null_mz"),
        count_missing("Signal").alias("n_null_signal"),
    )

    def tally(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, F.lit(1)))

    agg = base.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("rows"),
        tally(F.col("no_spectrum")).alias("null_spectra"),
        tally(F.col("empty")).alias("empty_spectra"),
        tally(F.col("legacy")).alias("legacy_rows"),
        tally(F.col("rt").isNull()).alias("null_times"),
        F.count_distinct("rt").alias("distinct_times"),
        F.coalesce(F.sum("n_null_mz"), F.lit(0)).cast("long").alias("null_mz"),
        F.coalesce(F.sum("n_null_signal"), F.lit(0)).cast("long").alias("null_signal"),
    )
    return agg.select(
        "run_id",
        "rows",
        "null_spectra",
        "empty_spectra",
        "legacy_rows",
        "null_times",
        (F.col("rows") - F.col("distinct_times") - F.col("null_times")).alias("repeated_times"),
        "null_mz",
        "null_signal",
    )


def signal_balance_check(scans: DataFrame) -> DataFrame:
    """Per run, total signal in the scan, peak and chromatogram forms, and whether they agree.

    The scan total adds the per-scan totals of :func:`scan_summary`.  The peak
    and chromatogram totals come from one pass over the exploded peaks grouped
    by (run, bin): every non-null signal counts for the peaks, only complete
    points (time and signal present) for the chromatograms.
    """
    scan_t = scan_summary(scans).groupBy("run_id").agg(F.sum("signal_sum").alias("scan_total"))
    complete = F.col("rt_ms").isNotNull() & F.col("signal").isNotNull()
    per_bin = (
        explode_peaks(scans)
        .withColumn("mz", nominal_mass("mz"))
        .groupBy("run_id", "mz")
        .agg(
            F.sum("signal").alias("peak_part"),
            F.sum(F.when(complete, F.col("signal"))).alias("eic_part"),
        )
    )
    forms = per_bin.groupBy("run_id").agg(
        F.sum("peak_part").alias("peak_total"), F.sum("eic_part").alias("eic_total")
    )
    joined = scan_t.join(forms, "run_id", "full")
    totals = [
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
        for c in ("scan_total", "peak_total", "eic_total")
    ]
    out = joined.select("run_id", *totals)
    return out.withColumn(
        "balanced",
        (F.col("scan_total") == F.col("peak_total")) & (F.col("peak_total") == F.col("eic_total")),
    )


def file_load_report(run_files: DataFrame, imports: DataFrame) -> DataFrame:
    """Per landed file: scans and peaks it gave, whether it loaded, and its arrival lag.

    ``lag_s`` is whole seconds from acquisition to arrival, rounded down; null
    when the acquisition time is unknown.
    """
    per_file = imports.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("scans"),
        F.coalesce(F.sum(F.array_size(chosen_spectrum(imports))), F.lit(0)).cast("long").alias("peaks"),
    ).withColumnRenamed("file_path", "i_file_path")
    joined = run_files.join(per_file, F.col("file_path") == F.col("i_file_path"), "left")
    micros = F.unix_micros("arrived_at") - F.unix_micros("acquired_at")
    lag = F.floor(micros.cast("double") / F.lit(1_000_000.0))
    scans = F.coalesce(F.col("scans"), F.lit(0)).cast("long")
    return joined.select(
        "file_path",
        "run_id",
        scans.alias("scans"),
        F.coalesce(F.col("peaks"), F.lit(0)).cast("long").alias("peaks"),
        (scans > 0).alias("loaded"),
        lag.cast("long").alias("lag_s"),
    )
