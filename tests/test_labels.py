"""Labels with each saved view's settings, against plain Python."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from spectraframe import jobs
from spectraframe.operators import reports


def plain(value) -> str:
    """The shortest text of a number, written out in full."""
    text = f"{Decimal(str(value)):f}"
    return text.removesuffix(".0")


def test_time_labels(spark, data_root):
    folder = f"{data_root}/odd"
    views = jobs.saved_views(spark, folder).collect()
    expected = Counter()
    for scan in jobs.scans(spark, folder).collect():
        settings = [(v.view_id, v.time_unit, v.time_precision) for v in views if v.run_id == scan.run_id]
        for view_id, unit, precision in settings or [(None, "second", 2)]:
            value = None if scan.rt_ms is None else scan.rt_ms / {"millisecond": 1, "second": 1000, "minute": 60000}[unit]
            labels = (None, None) if value is None else (f"{value:.{precision}f}", plain(value))
            expected[view_id, scan.run_id, scan.rt_ms, unit, precision, *labels] += 1
    assert Counter(map(tuple, jobs.scan_time_labels(spark, folder).collect())) == expected


def test_mz_labels(spark, data_root):
    folder = f"{data_root}/odd"
    views = jobs.saved_views(spark, folder).collect()
    expected = Counter()
    for scan in jobs.scans(spark, folder).collect():
        settings = [(v.view_id, v.mz_precision) for v in views if v.run_id == scan.run_id] or [(None, 1)]
        for peak in scan.spectrum or []:
            mz = None if peak is None else peak.mz
            for view_id, precision in settings:
                labels = ("null", "null") if mz is None else (f"{mz:.{precision}f}", plain(np.float32(mz)))
                expected[view_id, scan.run_id, scan.rt_ms, mz, precision, *labels] += 1
    assert Counter(map(tuple, jobs.mz_labels(spark, folder).collect())) == expected


def test_runs_without_masses_count_zero(spark):
    scans = spark.createDataFrame(
        [("a", 1, []), ("b", 1, None), ("c", 1, [(41.0, 5)])],
        "run_id string, rt_ms int, spectrum array<struct<mz: float, signal: int>>",
    )
    found = reports.approx_distinct_masses(scans).orderBy(F.col("run_id")).collect()
    assert [(r.run_id, r.masses_approx) for r in found] == [("a", 0), ("b", 0), ("c", 1)]
