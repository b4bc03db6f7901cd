"""Readers, exports and merges: round trips, skipped files and idempotence."""

from __future__ import annotations

import datetime as dt

import pytest
from compare import spark_rows
from fixtures import EDGE, TINY, scans_df
from pyspark.sql import functions as F

from spectraframe.schema import IMPORTS, RUN_FILES, SchemaError, check_imports, conform_scans
from spectraframe.sources import ingest
from spectraframe.sources.readers import read_run_files, rejected_files


@pytest.fixture()
def scans(spark):
    return scans_df(spark, TINY + EDGE + TINY[:1])


def _imports(spark, rows, legacy=False):
    # Rows of a run file in either layout (made up for the test).
    data = [
        (run, None, rt, None if legacy else spec, spec if legacy else None)
        for run, rt, spec in rows
    ]
    return spark.createDataFrame(data, IMPORTS).drop("file_path")


def test_mixed_folder(spark, tmp_path):
    folder = tmp_path / "landing"
    _imports(spark, TINY[:2]).coalesce(1).write.parquet(str(folder / "current"))
    _imports(spark, TINY[4:], legacy=True).coalesce(1).write.parquet(str(folder / "legacy"))
    # Made-up unreadable upload: text under a Parquet name.
    (folder / "bad.parquet").write_text("this is not a parquet file\n")
    paths = [str(folder / "current"), str(folder / "legacy"), str(folder / "bad.parquet")]
    rows = read_run_files(spark, paths)
    scans = conform_scans(rows)
    assert sorted(r.run_id for r in scans.collect()) == ["a", "a", "b"]
    assert all(r.spectrum is not None for r in scans.collect())
    listing = spark.createDataFrame(
        [(p, None, "parquet", 1, None, dt.datetime(2026, 1, 1)) for p in paths], RUN_FILES
    )
    listing = listing.withColumn(
        "file_path", F.when(F.col("file_path").endswith("bad.parquet"), F.col("file_path")).otherwise(F.lit(None))
    ).where(F.col("file_path").isNotNull())
    bad = rejected_files(listing, rows).collect()
    assert [r.file_path for r in bad] == [str(folder / "bad.parquet")]


def test_type_check_at_load(spark):
    wrong = spark.createDataFrame([("r", "soon")], "run_id string, RetentionTime string")
    with pytest.raises(SchemaError):
        check_imports(wrong.withColumn("MassSpectrum", F.lit(None)))


def _landed(spark):
    rows = []
    for i, (run, rt, spec) in enumerate(TINY + EDGE):
        rows.append((run, f"landing/f{i % 5}.parquet", rt, spec, None))
    rows.append(rows[0])  # a row written twice in a file
    imports = spark.createDataFrame(rows, IMPORTS)
    files = [
        (f"landing/f{i}.parquet", None, "parquet", 10, None, dt.datetime(2026, 1, 1, 0, i))
        for i in range(6)  # f5 gave no rows
    ]
    return imports, spark.createDataFrame(files, RUN_FILES)


@pytest.mark.parametrize("batch_files", [1, 2, None])
def test_merge_is_idempotent(spark, tmp_path, batch_files):
    imports, listing = _landed(spark)
    table, log = str(tmp_path / "scans"), str(tmp_path / "log")
    ingest.merge_new_files(imports, listing, table, log, batch_files, max_batches=1)
    # A stop, then the first batch delivered again, then a resume.
    again = spark.read.parquet(log).select("file_path").distinct()
    ingest.merge_batch(imports, again, table, log, 0)
    ingest.merge_new_files(imports, listing, table, log, batch_files)
    assert ingest.merge_new_files(imports, listing, table, log, batch_files) == 0
    merged = ingest.read_merged(spark, table, log)
    want = conform_scans(imports, keep_source=True)
    assert spark_rows(merged) == spark_rows(want)


def test_merging_a_path_again_replaces_its_rows_in_every_run(spark, tmp_path):
    imports, _ = _landed(spark)
    table, log = str(tmp_path / "scans"), str(tmp_path / "log")
    file = imports.select("file_path").orderBy("file_path").limit(1)
    path = file.first()[0]
    ingest.merge_batch(imports, file, table, log, 0)
    assert ingest.read_merged(spark, table, log).count() > 0
    renamed = imports.withColumn("run_id", F.lit("007"))
    ingest.merge_batch(renamed, file, table, log, 1)
    merged = ingest.read_merged(spark, table, log)
    assert {r.run_id for r in merged.collect()} == {"007"}
    assert merged.count() == imports.where(F.col("file_path") == path).count()
    ingest.merge_batch(imports.limit(0), file, table, log, 2)  # delivered again without rows
    assert ingest.read_merged(spark, table, log).count() == 0


def test_ingest_runs_reruns_replace(spark, tmp_path):
    imports, listing = _landed(spark)
    first = ingest.ingest_runs(imports, listing, str(tmp_path / "t"), str(tmp_path / "r"))
    n = first.count()
    second = ingest.ingest_runs(imports, listing, str(tmp_path / "t"), str(tmp_path / "r"))
    assert second.count() == n == imports.count()
    assert [r.file_path for r in spark.read.parquet(str(tmp_path / "r")).collect()] == ["landing/f5.parquet"]


def test_command_line_runs_a_job(spark, data_root, tmp_path, capsys):
    from spectraframe.__main__ import job_names, main

    assert "view_eics_by_mz" in job_names() and "scans" not in job_names()
    assert main(["--list"]) == 0
    assert "scan_summary" in capsys.readouterr().out
    out = str(tmp_path / "summary")
    assert main(["scan_summary", f"{data_root}/sf0.001", out, "--by-run"]) == 0
    assert spark.read.parquet(out).count() == spark.read.parquet(f"{data_root}/sf0.001/scan_imports.parquet").count()


def test_merge_resumes_after_a_stop_between_rows_and_log(spark, tmp_path):
    imports, listing = _landed(spark)
    table, log = str(tmp_path / "scans"), str(tmp_path / "log")
    # The rows of the first two files are stored, but the stop comes before the log records them.
    first = listing.orderBy("arrived_at").limit(2).select("file_path")
    ingest.merge_batch(imports, first, table, str(tmp_path / "lost-log"), 0)
    ingest.merge_new_files(imports, listing, table, log, 2)
    merged = ingest.read_merged(spark, table, log)
    assert spark_rows(merged) == spark_rows(conform_scans(imports, keep_source=True))


def test_listing_and_json_lines_run_files(spark, tmp_path):
    from spectraframe.sources.readers import landed_paths

    folder = tmp_path / "landing"
    _imports(spark, TINY[:2]).coalesce(1).write.parquet(str(folder / "current"))
    _imports(spark, TINY[4:], legacy=True).coalesce(1).write.json(str(folder / "legacy-jsonl"))
    # Made-up unreadable upload: text under a Parquet name.
    (folder / "current" / "broken.parquet").write_text("truncated upload\n")
    parquet_rows = read_run_files(spark, str(folder / "current"))
    json_rows = read_run_files(spark, str(folder / "legacy-jsonl"), fmt="jsonl")
    got = conform_scans(parquet_rows.unionByName(json_rows)).collect()
    assert sorted((r.run_id, r.rt_ms) for r in got) == [("a", 1000), ("a", 2000), ("b", 1000)]
    assert all(r.spectrum for r in got)
    listing = landed_paths(spark, str(folder))
    loaded = parquet_rows.unionByName(json_rows).select("file_path").distinct()
    unused = listing.join(loaded, "file_path", "left_anti").collect()
    assert [r.file_path.rsplit("/", 1)[1] for r in unused] == ["broken.parquet"]


def test_command_line_writes_json_lines(spark, data_root, tmp_path):
    from spectraframe.__main__ import main

    out = str(tmp_path / "times")
    assert main(["convert_time", f"{data_root}/odd", out, "--format", "json"]) == 0
    back = spark.read.schema("run_id string, rt_ms int, t_ms double, t_s double, t_min double").json(out)
    assert back.count() == spark.read.parquet(f"{data_root}/odd/scan_imports.parquet").count()
    assert back.where("rt_ms IS NULL AND t_s IS NULL").count() == back.where("rt_ms IS NULL").count()
