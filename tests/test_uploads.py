"""Uploaded run files of every kind, opened from their bytes."""

from __future__ import annotations

import io

import pyarrow as pa
import pyarrow.parquet as pq

from spectraframe.sources.ingest import latest_deliveries, open_run_files
from spectraframe.sources.uploads import open_uploads, upload_report


def parquet(table: dict) -> bytes:
    out = io.BytesIO()
    pq.write_table(pa.table(table), out)
    return out.getvalue()


# Made up for the test: five scans and five damaged lines.
TEXT = b"""{"RetentionTime": 1, "MassSpectrum": [{"Signal": 5, "MassToCharge": 41.1}], "note": [1]}\r
{"RetentionTime": 2, "Masspectrum": [{"MassToCharge": null, "Signal": 7.0}, null]}
   \r
{"RetentionTime": 3, "MassSpectrum": []}
{"RetentionTime": 4, "MassSpectrum": [{"MassToCharge": 41.1
{"RetentionTime": "5", "MassSpectrum": []}
{"RetentionTime": 6, "MassSpectrum": [{"MassToCharge": "x", "Signal": 1}]}
{"MassSpectrum": []}
[1, 2]

{"RetentionTime": null, "MassSpectrum": null}
{"RetentionTime": 3, "MassSpectrum": []}"""
GOOD = parquet({"other": ["x", "y"], "Masspectrum": [[{"Signal": 9.0, "MassToCharge": 57.25}], None], "RetentionTime": pa.array([8, 9], pa.int64())})
WRONG = parquet({"RetentionTime": [1, 2], "MassSpectrum": [[{"MassToCharge": 1.0, "Signal": "x"}], []]})
FILES = [
    ("a.parquet", TEXT), ("b.jsonl", GOOD), ("wrong.parquet", WRONG), ("cut.parquet", GOOD[:-20]),
    ("empty", b""), ("null", None), ("junk", bytes(range(128, 256))), ("no rows", parquet({"RetentionTime": pa.array([], pa.int32())})),
]


def test_readable_scans_load_and_losses_are_counted(spark, tmp_path):
    files = spark.createDataFrame(FILES, "file_path string, content binary")
    scans = open_run_files(files, f"{tmp_path}/scans", f"{tmp_path}/report").collect()
    found = [(r.file_path, r.rt_ms, r.spectrum and [p and (round(p.mz, 4) if p.mz else p.mz, p.signal) for p in r.spectrum]) for r in scans]
    assert sorted(found, key=str) == sorted(
        [
            ("a.parquet", 1, [(41.1, 5)]), ("a.parquet", 2, [(None, 7), None]), ("a.parquet", 3, []), ("a.parquet", None, None),
            ("a.parquet", 3, []), ("b.jsonl", 8, [(57.25, 9)]), ("b.jsonl", 9, None),
        ],
        key=str,
    )
    report = {r.file_path: tuple(r)[1:] for r in spark.read.parquet(f"{tmp_path}/report").collect()}
    unloaded = {path: (False, 0, None) for path, _ in FILES[2:]}
    assert report == {"a.parquet": (True, 5, 5), "b.jsonl": (True, 2, 0), **unloaded}
    assert upload_report(open_uploads(files.limit(0))).count() == 0


def test_a_later_delivery_replaces_the_file(spark):
    paths = ["landing/x", "landing/x", "landing/y", "landing/_redelivered/x", "landing/_redelivered/z", "landing/xx"]
    scans = spark.createDataFrame([(p, i) for i, p in enumerate(paths)], "source_file string, rt_ms int")
    kept = latest_deliveries(scans)
    assert sorted(r.rt_ms for r in kept.collect()) == [2, 3, 4, 5]
    assert latest_deliveries(kept).count() == 4
