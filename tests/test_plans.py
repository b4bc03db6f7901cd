"""Plan shape: built-in expressions only, no needless shuffles, pushed-down scans."""

from __future__ import annotations

import pytest
from fixtures import scans_df
from pyspark.sql import functions as F

from spectraframe import jobs
from spectraframe.operators import chromatograms, filter_time_range, normalize_signal, scan_summary
from spectraframe.operators.series import eic_line_series

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_JOBS = [
    "scan_summary", "build_eic", "eic_summary", "normalize_signal", "nest_peaks", "stacked_series",
    "bar_series", "eic_line_series", "run_overview", "scan_quality_report", "approx_distinct_masses",
    "approx_tic_quantiles", "view_peaks_by_mz", "view_norm_eics_by_mz", "filter_time_range",
    "scan_table_report", "eic_table_report", "signal_balance_check", "spectrum_at", "eic_at",
]


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_in_plans(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert not any(node in text for node in PYTHON_NODES), text


def test_scan_summary_needs_no_exchange(spark, data_root):
    assert "Exchange" not in plan_text(jobs.scan_summary(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("name", ["view_eics_by_mz", "view_norm_eics_by_mz", "view_filtered_eics_by_mz", "eic_table_report"])
def test_chromatograms_are_numbered_without_their_points(spark, data_root, name):
    """No window may hold point lists, or one task would get all points of a run."""
    plan = getattr(jobs, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Window" in line]


def test_time_filter_reaches_the_scan(spark, data_root):
    scans = jobs.scans(spark, f"{data_root}/sf0.001").where(F.col("rt_ms") > 1000)
    text = plan_text(scans)
    assert "PushedFilters: [IsNotNull(RetentionTime), GreaterThan(RetentionTime,1000)]" in text


def test_spectrum_columns_are_pruned(spark, data_root):
    totals = jobs.scans(spark, f"{data_root}/sf0.001").select("run_id", F.array_max("spectrum.signal"))
    text = plan_text(totals)
    assert "file_path" not in text.split("ReadSchema")[1].split("\n")[0]


def test_flat_eic_measures_are_partially_aggregated(spark, data_root):
    text = plan_text(jobs.eic_summary_flat(spark, f"{data_root}/sf0.001"))
    assert "HashAggregate" in text and "partial_" in text


def test_zoom_windows_join_on_run_and_time_bucket(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scans = jobs.scans(spark, folder)
    windows = spark.read.schema(jobs.ZOOM_WINDOWS).parquet(f"{folder}/zoom_windows.parquet")
    minutes = filter_time_range(scans, windows).drop("spectrum")
    seconds = filter_time_range(scans, windows, bucket_ms=5000).drop("spectrum")
    assert "w_bucket" in plan_text(minutes)
    assert sorted(map(tuple, minutes.collect())) == sorted(map(tuple, seconds.collect()))
    assert minutes.count() > 0


def test_summary_on_normalized_signals_is_double(spark, data_root):
    out = scan_summary(jobs.normalize_signal(spark, f"{data_root}/sf0.001"))
    assert dict(out.dtypes)["signal_sum"] == "double"


def _window_keys(text: str) -> list[str]:
    import re

    return re.findall(r"Window \[.*?\], \[([^\]]*)\]", text)


@pytest.mark.parametrize("name", ["view_scans_by_time", "view_peaks_by_time", "scan_table_page"])
def test_run_positions_never_window_a_whole_run(spark, data_root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    keys = _window_keys(text)
    assert keys, text
    assert all("__bucket" in k for k in keys), keys


def test_chromatogram_groups_are_keyed_by_run_and_bin(spark, data_root):
    text = plan_text(jobs.build_eic(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(run_id" in text and ", mz" in text.split("hashpartitioning(run_id")[1][:40]


def test_positions_need_one_shuffle_of_the_rows(spark, data_root, monkeypatch):
    """With a count table too large to broadcast, the join and the window share one partitioning."""
    from spectraframe.operators.chromatograms import binned_peaks
    from spectraframe.plans import indexing

    monkeypatch.setattr(indexing, "sized_side", lambda side, max_rows: side.checkpoint())
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        peaks = binned_peaks(jobs.explode_peaks(spark, f"{data_root}/sf0.001"))
        for group in (["run_id"], ["run_id", "mz"]):
            placed = indexing.index_by_time(peaks, group, ["rt_ms", "signal"])
            text = plan_text(placed)
            assert "SortMergeJoin" in text or "ShuffledHashJoin" in text
            # One exchange for the peaks, one for the counts.
            assert text.count("Exchange hashpartitioning") == 2, text
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", ["eic_line_series", "normalized_eic_line_series", "eic_at", "eic_table_report"])
def test_points_are_placed_without_lists(spark, data_root, name):
    assert "collect_list" not in plan_text(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))


@pytest.mark.parametrize("prepare", [lambda scans: scans, normalize_signal])
def test_line_series_tasks_follow_the_number_of_points(spark, monkeypatch, prepare):
    monkeypatch.setattr(chromatograms, "TASK_POINTS", 20)
    rows = [("r", time, [(mz, 5), (mz, 7)]) for time in range(300) for mz in (-0.2, 0.2, 50.0)]
    lines = eic_line_series(prepare(scans_df(spark, rows)))
    assert lines.rdd.getNumPartitions() == 1800 // 20
    got = {(r.mz, r.idx, r.x) for r in lines.collect()}
    assert got == {(0.0, i, i // 4) for i in range(1200)} | {(50.0, i, i // 2) for i in range(600)}
