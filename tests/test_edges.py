"""One run per awkward case: null spectra, repeated times, zero runs, null fields, bin edges."""

from __future__ import annotations

import pytest
from fixtures import EDGE, scans_df
from pyspark.sql import functions as F

from spectraframe.functions import float_label, list_preview, nominal_mass
from spectraframe.operators import (
    build_eic,
    drop_empty_scans,
    explode_peaks,
    nest_peaks,
    normalize_signal,
    scan_summary,
)
from spectraframe.plans.views import view_scans_by_time


@pytest.fixture(scope="module")
def edge(spark):
    return scans_df(spark, EDGE)


def _by_run(df, run):
    return df.where(F.col("run_id") == run).collect()


def test_null_spectrum(edge):
    assert _by_run(drop_empty_scans(edge), "null_spectrum") == []
    assert [tuple(r) for r in _by_run(explode_peaks(edge), "null_spectrum")] == [
        ("null_spectrum", 1000, None, None)
    ]
    (row,) = _by_run(scan_summary(edge), "null_spectrum")
    assert tuple(row)[3:] == (None,) * 6


def test_duplicate_time(edge):
    assert len(_by_run(scan_summary(edge), "dup_time")) == 2
    assert len(_by_run(normalize_signal(edge), "dup_time")) == 2
    (merged,) = _by_run(nest_peaks(explode_peaks(edge)), "dup_time")
    assert [tuple(p) for p in merged.spectrum] == [(41.0, 5), (42.0, 7)]


def test_all_zero_run_normalizes_to_null(edge):
    (row,) = _by_run(normalize_signal(edge), "all_zero")
    assert [p.signal for p in row.spectrum] == [None]


def test_null_signal(edge):
    (row,) = _by_run(scan_summary(edge), "null_signal")
    assert (row.peak_count, row.signal_sum) == (2, 5)
    (eic,) = _by_run(build_eic(edge), "null_signal")
    assert eic.mz == 41.0 and [tuple(p) for p in eic.eic] == [(1000, 5)]


def test_null_time(edge):
    assert len(_by_run(drop_empty_scans(edge), "null_time")) == 1
    (eic,) = _by_run(build_eic(edge), "null_time")
    assert eic.mz == 41.0 and eic.eic == []


def test_null_time_sorts_first(spark):
    df = scans_df(spark, [("r", 5, [(1.0, 1)]), ("r", None, [(1.0, 1)]), ("r", 3, [])])
    got = sorted((r.idx, r.rt_ms) for r in view_scans_by_time(df).collect())
    assert got == [(0, None), (1, 3), (2, 5)]


def test_null_mz(edge):
    (eic,) = _by_run(build_eic(edge), "null_mz")
    assert eic.mz is None and [tuple(p) for p in eic.eic] == [(1000, 5)]


def test_bin_edge(edge):
    got = sorted(r.mz for r in _by_run(build_eic(edge), "bin_edge"))
    assert got == [42.0, 43.0]


def test_rounding_ties_go_up(spark):
    rows = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (42.5,)], "mz float")
    assert [r[0] for r in rows.select(nominal_mass("mz")).collect()] == [1.0, 2.0, 3.0, 43.0]


def test_previews(spark):
    df = spark.createDataFrame([([],), ([1],), ([1, 2],), ([1, 2, 3],), (None,)], "a array<int>")
    out = df.select(
        list_preview(
            F.array_size("a"),
            F.try_element_at("a", F.lit(1)).cast("string"),
            F.try_element_at("a", F.lit(-1)).cast("string"),
        )
    ).collect()
    assert [r[0] for r in out] == ["[]", "[1]", "[1, 2]", "[1, … 3]", None]


def test_float_labels(spark):
    values = [43.0, 41.25, 1.0e7, 1.2345e-5, 0.001, 1234.03125, None, -2.5]
    df = spark.createDataFrame([(v,) for v in values], "x float")
    got = [r[0] for r in df.select(float_label("x")).collect()]
    assert got == ["43", "41.25", "10000000", "0.000012345", "0.001", "1234.0312", None, "-2.5"]


def test_conform_by_field_name_when_fields_are_reordered(spark):
    from spectraframe.schema import conform_scans

    df = spark.createDataFrame(
        [("r", 1, [(7, 41.5)], None)],
        "run_id string, RetentionTime int, MassSpectrum array<struct<Signal:int, MassToCharge:float>>, "
        "Masspectrum array<struct<Signal:int, MassToCharge:float>>",
    )
    (row,) = conform_scans(df).collect()
    assert [tuple(p) for p in row.spectrum] == [(41.5, 7)]


def test_float_labels_match_shortest_round_trip_text(spark):
    import numpy as np

    rng = np.random.default_rng(7)
    values = np.concatenate(
        [
            rng.uniform(0, 5000, 20000),
            rng.uniform(-5000, 0, 2000),
            10.0 ** rng.uniform(-8, 12, 4000),
            np.arange(0, 2000) / 8.0,
        ]
    ).astype(np.float32)
    df = spark.createDataFrame([(float(v),) for v in values], "x float")
    got = [r[0] for r in df.select(float_label("x")).collect()]
    want = [np.format_float_positional(v, unique=True, trim="-") for v in values]
    bad = [(float(v), g, w) for v, g, w in zip(values, got, want) if g != w]
    assert not bad, bad[:5]


def test_fixed_decimals_round_the_exact_binary_value_half_even(spark):
    from decimal import ROUND_HALF_EVEN, Decimal

    import numpy as np

    from spectraframe.functions import format_fixed

    rng = np.random.default_rng(11)
    doubles = np.concatenate([rng.uniform(0, 3000, 3000), np.arange(0, 400) / 8.0, np.arange(0, 400) * 0.005])
    floats = rng.uniform(0, 3000, 3000).astype(np.float32).astype(np.float64)
    # Doubles up to 10 decimals and float-valued m/z up to 13: at most 15 significant digits.
    for values, precisions in ((doubles, (0, 1, 2, 5, 10)), (floats, (1, 4, 13))):
        df = spark.createDataFrame([(float(v),) for v in values], "x double")
        for decimals in precisions:
            got = [r[0] for r in df.select(format_fixed("x", decimals)).collect()]
            quantum = Decimal(1).scaleb(-decimals)
            want = [format(Decimal(float(v)).quantize(quantum, rounding=ROUND_HALF_EVEN), "f") for v in values]
            bad = [(float(v), g, w) for v, g, w in zip(values, got, want) if g != w]
            assert not bad, (decimals, bad[:5])
