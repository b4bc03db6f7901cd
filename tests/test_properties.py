"""Laws that hold on any input: balances, normalization maxima, independence of runs."""

from __future__ import annotations

import pytest
from compare import spark_rows
from hypothesis import given, settings
from hypothesis import strategies as st
from fixtures import EDGE, TINY, scans_df
from pyspark.sql import Window
from pyspark.sql import functions as F

from spectraframe import jobs
from spectraframe.operators import (
    build_eic,
    eic_summary,
    explode_peaks,
    normalize_signal,
    scan_summary,
)
from spectraframe.plans.indexing import index_by_time, index_within
from spectraframe.plans.views import index_by_mz, view_scans_by_time


@pytest.fixture(scope="module")
def scans(spark, data_root):
    return jobs.scans(spark, f"{data_root}/sf0.001")


def test_total_signal_is_the_same_in_every_shape(scans):
    timed = scans.where(F.col("rt_ms").isNotNull())
    by_scan = scan_summary(timed).agg(F.sum("signal_sum")).first()[0]
    by_peak = explode_peaks(timed).agg(F.sum("signal")).first()[0]
    by_eic = eic_summary(build_eic(timed)).agg(F.sum("signal_sum")).first()[0]
    assert by_scan == by_peak == by_eic


def test_normalized_maximum_is_one(scans):
    norm = normalize_signal(scans)
    raw_max = scans.groupBy("run_id").agg(F.max(F.array_max("spectrum.signal")).alias("m"))
    norm_max = norm.groupBy("run_id").agg(F.max(F.array_max("spectrum.signal")).alias("n"))
    rows = raw_max.join(norm_max, "run_id").where("m > 0").collect()
    assert rows and all(r.n == 1.0 for r in rows)


def test_adding_a_run_changes_no_other_run(spark):
    base = scans_df(spark, TINY)
    more = base.unionByName(scans_df(spark, EDGE))
    for op in (normalize_signal, view_scans_by_time, lambda s: eic_summary(build_eic(s))):
        alone = spark_rows(op(base))
        together = spark_rows(op(more).where(F.col("run_id").isin("a", "b")))
        assert alone == together


def test_repartitioning_changes_nothing(scans):
    a = spark_rows(view_scans_by_time(scans).drop("spectrum"))
    b = spark_rows(view_scans_by_time(scans.repartition(13)).drop("spectrum"))
    assert a == b


def test_index_within_matches_a_window(spark):
    # A skewed table: one group holds most rows; the order key has ties and nulls.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 1000).alias("k"),
        F.col("id"),
    )
    got = index_within(df, ["g"], ["k", "id"])
    w = Window.partitionBy("g").orderBy(F.col("k").asc_nulls_first(), "id")
    want = df.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(map(tuple, got.select("g", "id", "idx").collect())) == sorted(
        map(tuple, want.select("g", "id", "idx").collect())
    )


def test_index_within_global_and_side_without_broadcast(spark):
    df = spark.range(0, 3000).select((F.col("id") * 7919 % 3001).alias("k"))
    got = index_within(df, [], ["k"], max_broadcast_rows=0)
    rows = sorted((r.k, r.idx) for r in got.collect())
    assert [i for _, i in rows] == list(range(3000))


def test_index_by_time_matches_a_window(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise((F.col("id") % 50).cast("string")).alias("g"),
        F.when(F.col("id") % 89 == 0, F.lit(None)).otherwise(F.col("id") * 37 % 250000).alias("rt_ms"),
        (F.col("id") % 3).alias("k"),
        F.col("id"),
    )
    got = index_by_time(df, ["g"], ["rt_ms", "k", "id"], bucket_ms=997)
    w = Window.partitionBy("g").orderBy(F.col("rt_ms").asc_nulls_first(), "k", "id")
    want = df.withColumn("idx", (F.row_number().over(w) - 1).cast("int"))
    assert sorted(map(tuple, got.select("g", "id", "idx").collect())) == sorted(
        map(tuple, want.select("g", "id", "idx").collect())
    )


def test_page_of_any_view_matches_scan_table_page(spark, scans):
    from spectraframe.plans.views import page, scan_table_page, with_row_index

    cols = ["pos", "run_id", "rt_ms", "idx", "peak_count", "signal_sum"]
    general = page(view_scans_by_time(scans), 100, 50).select(*cols)
    direct = scan_table_page(scans, 100, 50).select(*cols)
    assert spark_rows(general) == spark_rows(direct)
    assert sorted(r.pos for r in direct.collect()) == list(range(100, 150))
    peaks = with_row_index(explode_peaks(scans), "mz")
    assert page(peaks, 0, 10).count() == 10


def test_weighted_index_is_a_running_total(spark):
    df = spark.range(0, 5000).select(
        (F.col("id") % 7).cast("string").alias("g"), F.col("id"), (F.col("id") % 5).alias("w")
    )
    got = index_within(df, ["g"], ["id"], "start", weight="w")
    w = Window.partitionBy("g").orderBy("id").rowsBetween(Window.unboundedPreceding, -1)
    want = df.withColumn("start", F.coalesce(F.sum("w").over(w), F.lit(0)))
    assert sorted(map(tuple, got.select("g", "id", "start").collect())) == sorted(
        map(tuple, want.select("g", "id", "start").collect())
    )


def test_peak_positions_match_a_plain_window(spark, scans):
    peaks, order = explode_peaks(scans), ["mz", "rt_ms", "signal"]
    window = Window.partitionBy("run_id").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    plain = peaks.withColumn("idx", (F.row_number().over(window) - 1).cast("int"))
    assert spark_rows(index_within(peaks, ["run_id"], order)) == spark_rows(plain)


@pytest.mark.parametrize("bucket_rows", [1, 40, 5000])
def test_positions_by_mz_match_a_window_however_finely_split(spark, bucket_rows):
    # One run holds most peaks, many of them on one m/z value; keys are missing, repeated or not numbers.
    peaks = spark.range(0, 12000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).when(F.col("id") % 10 < 9, (F.col("id") % 40).cast("string")).alias("run_id"),
        F.when(F.col("id") % 29 == 0, F.lit(None))
        .when(F.col("id") % 31 == 0, F.lit("NaN"))
        .when(F.col("id") % 3 == 0, F.lit("43.5"))
        .otherwise(F.col("id") * 7919 % 99991 / 100 - 3)
        .cast("float")
        .alias("mz"),
        F.when(F.col("id") % 23 > 0, F.col("id") * 37 % 250000).cast("int").alias("rt_ms"),
        F.when(F.col("id") % 19 > 0, F.col("id") % 7).cast("int").alias("signal"),
    )
    peaks = peaks.union(peaks.where("signal = 3"))
    window = Window.partitionBy("run_id").orderBy(*[F.col(c).asc_nulls_first() for c in ("mz", "rt_ms", "signal")])
    plain = peaks.withColumn("idx", (F.row_number().over(window) - 1).cast("int"))
    assert spark_rows(index_by_mz(peaks, bucket_rows=bucket_rows)) == spark_rows(plain)


def _python_positions(rows, order):
    """Per group, the multiset of (row, position) after a nulls-first sort by ``order``."""
    def key(row):
        return tuple((0, 0) if row[i] is None else (1, row[i]) for i in order)

    groups = {}
    for row in rows:
        groups.setdefault(row[0], []).append(row)
    out = []
    for members in groups.values():
        ordered = sorted(members, key=key)
        for i, row in enumerate(ordered):
            # Rows equal on every key may swap positions: compare positions as sets per key.
            out.append((row[0], key(row), i))
    return sorted(out)


def _positions_by_key(df, order_cols):
    rows = df.collect()
    return sorted(
        (r["g"], tuple((0, 0) if r[c] is None else (1, r[c]) for c in order_cols), r["idx"]) for r in rows
    )


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["a", "b", "c"]),
            st.one_of(st.none(), st.integers(0, 50_000)),
            st.one_of(st.none(), st.integers(0, 3)),
        ),
        min_size=1,
        max_size=60,
    )
)
def test_both_position_paths_match_python_sorting(spark, rows):
    df = spark.createDataFrame(rows, "g string, rt_ms int, k int")
    want = _python_positions(rows, [1, 2])
    by_time = index_by_time(df, ["g"], ["rt_ms", "k"], bucket_ms=1000)
    ranged = index_within(df, ["g"], ["rt_ms", "k"])
    assert _positions_by_key(by_time, ["rt_ms", "k"]) == want
    assert _positions_by_key(ranged, ["rt_ms", "k"]) == want


def test_rows_without_a_time_are_spread_and_numbered(spark):
    """A run without times: positions and stacking bases equal plain sorting and adding."""
    from spectraframe.operators import stacked_series

    # Peaks made up for the test: no times, ties, a missing and a NaN m/z, missing signals.
    masses = [None, 41.25, 41.75, 41.75, 57.0, 100.5, float("nan")]
    rows = [("r", None, m, s) for m in masses for s in (None, 3, 5)] + [("r", 7, 41.0, 2), (None, None, 9.0, 4), (None, 1, 9.0, 4)]
    peaks = spark.createDataFrame(rows, "run_id string, rt_ms int, mz float, signal int")

    def key(row):
        return (row[2] is not None, row[2] != row[2], row[2] if row[2] and row[2] == row[2] else 0, row[3] is not None, row[3] or 0)

    placed = index_by_time(peaks, ["run_id"], ["rt_ms", "mz", "signal"]).where("run_id = 'r' and rt_ms is null").collect()
    assert [r.idx for r in sorted(placed, key=lambda r: r.idx)] == list(range(21))
    assert [key(r) for r in sorted(placed, key=lambda r: r.idx)] == sorted(map(key, rows[:21]))
    assert sorted(r.idx for r in index_by_time(peaks, ["run_id"], ["rt_ms", "mz"]).where("run_id is null").collect()) == [0, 1]
    bases = sorted(r.base for r in stacked_series(peaks).where("run_id = 'r' and rt_ms is null").collect())
    total, want = 0, []
    for row in sorted(rows[:21], key=key):
        want.append(total)
        total += row[3] or 0
    assert bases == want
