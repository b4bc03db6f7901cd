"""Run ids read back as stored, whatever they hold; tables of wrong types are refused."""

from __future__ import annotations

import datetime as dt

import pytest
from spectraframe.schema import IMPORTS, RUN_FILES, SchemaError
from spectraframe.sources import ingest
from spectraframe.sources.readers import read_imports

RUNS = ["", "007", "a/b", "a ", "x=y", "__HIVE"]


@pytest.fixture
def imports(spark):
    rows = [{"run_id": run, "file_path": f"f{i}", "RetentionTime": i, "MassSpectrum": [(41.0, i)]} for i, run in enumerate(RUNS)]
    return spark.createDataFrame([tuple(row.get(name) for name in IMPORTS.fieldNames()) for row in rows], IMPORTS)


@pytest.fixture
def listing(spark):
    now = dt.datetime(2026, 1, 1)
    return spark.createDataFrame([(f"f{i}", run, "parquet", 1, now, now) for i, run in enumerate(RUNS)], RUN_FILES)


def found(df):
    return sorted((r.run_id, r.rt_ms) for r in df.select("run_id", "rt_ms").collect())


EXPECTED = sorted((run, i) for i, run in enumerate(RUNS))


def test_ingest_and_merge_keep_run_ids(imports, listing, tmp_path, spark):
    assert found(ingest.ingest_runs(imports, listing, f"{tmp_path}/scans", f"{tmp_path}/rejected")) == EXPECTED
    for _ in range(2):
        ingest.merge_new_files(imports, listing, f"{tmp_path}/merged", f"{tmp_path}/log")
        assert found(ingest.read_merged(spark, f"{tmp_path}/merged", f"{tmp_path}/log")) == EXPECTED


def test_imports_with_text_times_are_refused(spark, tmp_path):
    path = str(tmp_path / "imports")
    spark.sql("select 'r' run_id, 'f' file_path, '12' RetentionTime, array(named_struct('MassToCharge', 1f, 'Signal', 1)) MassSpectrum").write.parquet(path)
    with pytest.raises(SchemaError, match="RetentionTime"):
        read_imports(spark, path)
