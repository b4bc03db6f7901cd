"""The original tool's binary files: reading, writing and loading whole folders."""

from __future__ import annotations

import struct

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from spectraframe import jobs
from spectraframe.schema import SOURCED_SCANS, conform_scans
from spectraframe.sources.ingest import export_dumps, load_run_folders, read_dumps

# Made up for the test: null times, fields and spectra, an empty spectrum.
SCANS = [(5, [(41.5, 7), (None, 0), (57.0, None)]), (None, None), (5, []), (-3, [(1.25, 65535)])]


def test_export_of_an_empty_table(spark, tmp_path):
    assert export_dumps(spark.createDataFrame([], SOURCED_SCANS), f"{tmp_path}/none").count() == 0


def test_stored_dumps_and_folders_agree(spark, data_root):
    folder = f"{data_root}/sf0.001"
    dumped = jobs.read_bincode_runs(spark, folder).select("file_path").distinct().count()
    lost = jobs.load_run_folders(spark, folder)
    whole, files = lost.where("line is null").count(), jobs.uploaded_files(spark, folder).count() + jobs.run_dumps(spark, folder).count()
    report = jobs.uploaded_file_report(spark, folder)
    assert dumped and files - whole == dumped + report.where("loaded").count()
    assert lost.where("line is not null").count() == (report.agg(F.sum("lost_lines")).first()[0] or 0)
