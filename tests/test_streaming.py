"""Streaming jobs over files landed by the test, with stops and restarts between arrivals."""

from __future__ import annotations

from compare import spark_rows
from fixtures import EDGE, TINY
from pyspark.sql import functions as F

from spectraframe import streaming
from spectraframe.operators import build_eic, eic_summary, explode_peaks, normalize_signal, scan_summary
from spectraframe.schema import IMPORTS, SCANS

ROWS = TINY + EDGE


def _land(spark, folder, part, rows):
    data = [(run, f"landing/{part}.parquet", rt, spec, None) for run, rt, spec in rows]
    spark.createDataFrame(data, IMPORTS).coalesce(1).write.mode("append").parquet(folder)


def _arrivals(spark, root, start):
    """Land three files (and an unreadable one), restarting the stream after each."""
    landing = f"{root}/landing"
    groups = [ROWS[:4], ROWS[4:9], ROWS[9:] + ROWS[:1]]
    for i, rows in enumerate(groups):
        _land(spark, landing, f"f{i}", rows)
        if i == 1:
            # A made-up partial upload that no reader can decode.
            with open(f"{landing}/partial-upload.parquet", "wb") as fh:
                fh.write(b"PAR1 truncated")
        start(landing).awaitTermination()
    all_rows = [r for g in groups for r in g]
    return spark.createDataFrame(all_rows, SCANS)


def test_stream_run_totals(spark, tmp_path):
    root = str(tmp_path)
    batch = _arrivals(
        spark, root, lambda landing: streaming.stream_run_totals(spark, landing, f"{root}/totals", f"{root}/ck")
    )
    cols = ["run_id", "scans", "peaks", "rt_ms_max", "signal_max", "signal_sum"]
    got = streaming.published_run_totals(spark, f"{root}/totals").select(*cols)
    want = scan_summary(batch).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.coalesce(F.sum("peak_count"), F.lit(0)).alias("peaks"),
        F.max("rt_ms").alias("rt_ms_max"),
        F.max("signal_max").alias("signal_max"),
        F.coalesce(F.sum("signal_sum"), F.lit(0)).alias("signal_sum"),
    )
    assert spark_rows(got) == spark_rows(want.select(*cols))
