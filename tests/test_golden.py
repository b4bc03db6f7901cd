"""Golden values on the tiny fixture: two runs, five scans."""

from __future__ import annotations

import pytest
from fixtures import TINY, scans_df
from pyspark.sql import functions as F

from spectraframe.functions import format_mz, format_time
from spectraframe.operators import (
    bar_series,
    build_eic,
    drop_empty_scans,
    eic_summary,
    explode_peaks,
    normalize_signal,
    scan_summary,
    stacked_series,
)
from spectraframe.plans.views import sort_by_mz


@pytest.fixture(scope="module")
def tiny(spark):
    return scans_df(spark, TINY)


def test_scan_summary(tiny):
    got = {
        (r.run_id, r.rt_ms): tuple(r)[3:]
        for r in scan_summary(tiny).collect()
    }
    assert got == {
        ("a", 1000): (2, 41.25, 43.0, 100, 800, 900),
        ("a", 2000): (3, 41.0, 43.25, 50, 400, 650),
        ("a", 3000): (0, None, None, None, None, 0),
        ("a", 61500): (1, 57.0, 57.0, 0, 0, 0),
        ("b", 1000): (2, 41.0, 57.5, 65535, 65535, 131070),
    }


def test_eics_with_measures(tiny):
    rows = eic_summary(build_eic(tiny)).collect()
    got = {(r.run_id, r.mz): ([tuple(p) for p in r.eic], *tuple(r)[3:]) for r in rows}
    assert got == {
        ("a", None): ([], 0, None, None, None, None, 0),
        ("a", 41.0): ([(1000, 100), (2000, 50)], 2, 1000, 2000, 50, 100, 150),
        ("a", 43.0): ([(1000, 800), (2000, 200), (2000, 400)], 3, 1000, 2000, 200, 800, 1400),
        ("a", 57.0): ([(61500, 0)], 1, 61500, 61500, 0, 0, 0),
        ("b", 41.0): ([(1000, 65535)], 1, 1000, 1000, 65535, 65535, 65535),
        ("b", 58.0): ([(1000, 65535)], 1, 1000, 1000, 65535, 65535, 65535),
    }
    dropped = {(r.run_id, r.mz) for r in build_eic(drop_empty_scans(tiny)).collect()}
    assert ("a", None) not in dropped and len(dropped) == 5


def test_counts(tiny):
    assert drop_empty_scans(tiny).count() == 4
    peaks = explode_peaks(tiny).collect()
    assert len(peaks) == 9
    assert [tuple(r) for r in peaks if r.mz is None] == [("a", 3000, None, None)]
    assert bar_series(tiny).count() == 8


def test_normalize(tiny):
    got = {(r.run_id, r.rt_ms): [p.signal for p in r.spectrum] for r in normalize_signal(tiny).collect()}
    assert got == {
        ("a", 2000): [0.5, 0.0625, 0.25],
        ("a", 1000): [0.125, 1.0],
        ("a", 3000): [],
        ("a", 61500): [0.0],
        ("b", 1000): [1.0, 1.0],
    }


def test_sort_by_mz(tiny):
    rows = sort_by_mz(explode_peaks(tiny).where(F.col("run_id") == "a")).collect()
    assert [r.mz for r in rows] == [None, 41.0, 41.25, 42.5, 43.0, 43.25, 57.0]


def test_stacked_bases(tiny):
    rows = stacked_series(explode_peaks(tiny)).where("run_id = 'a' AND rt_ms = 2000").collect()
    assert sorted((r.mz, r.base) for r in rows) == [(41.0, 0), (42.5, 50), (43.25, 250)]


def test_labels(spark):
    row = spark.range(1).select(
        format_time(F.lit(61500), "second").alias("s"),
        format_time(F.lit(61500), "minute").alias("m"),
        format_mz(F.lit(41.25).cast("float")).alias("mz"),
        format_mz(F.lit(None).cast("float")).alias("none"),
    ).first()
    assert tuple(row) == ("61.50", "1.02", "41.2", "null")
