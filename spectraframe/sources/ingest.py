"""Batch ingestion: landed run files into scans tables, idempotently.

Every writer here replaces what it writes (a rerun never appends twice) and
reads its table back through the declared schema, so the returned rows are the
stored rows.
"""

from __future__ import annotations

import time

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.chromatograms import clean_traces, eic_summary
from ..operators.scans import nest_peaks
from ..plans.indexing import index_within
from ..plans.views import view_scans_by_time
from ..plans.workspace import materialize, materialize_table
from ..schema import EICS, SCANS, SOURCED_SCANS, conform_scans
from .readers import rejected_files
from .dumps import write_dump
from .uploads import lost_parts, open_any, open_dump, open_uploads, upload_report, uploaded_scans
from .writers import assert_same_rows, mark_empty_keys, path_exists, read_partitioned, write_partitioned


# A file under REDELIVERED replaces the file of the same name under LANDING.
LANDING, REDELIVERED = "landing/", "landing/_redelivered/"


def ingest_runs(
    imports: DataFrame, run_files: DataFrame, table_path: str, rejected_path: str
) -> DataFrame:
    """Load every imported scan row into one scans table partitioned by run.

    Rows keep their source file; nothing is merged or de-duplicated.  Files that
    gave no rows are written to ``rejected_path``.  A rerun overwrites both.
    """
    scans = conform_scans(imports, keep_source=True)
    write_partitioned(scans, table_path)
    rejected_files(run_files, imports).write.mode("overwrite").parquet(rejected_path)
    return read_partitioned(imports.sparkSession, table_path, SOURCED_SCANS)


def ingest_peak_lists(peaks: DataFrame, table_path: str) -> DataFrame:
    """Nest long-form peak exports into scans (one per run and time) and store them by run."""
    write_partitioned(nest_peaks(peaks).select(*SCANS.fieldNames()), table_path)
    return read_partitioned(peaks.sparkSession, table_path, SCANS)


def ingest_traces(traces: DataFrame, table_path: str) -> DataFrame:
    """Store recorded chromatograms with complete, time-ordered points and their measures."""
    measured = eic_summary(clean_traces(traces).select(*EICS.fieldNames()))
    write_partitioned(measured, table_path)
    return read_partitioned(traces.sparkSession, table_path, measured.schema)


def load_and_view_runs(
    imports: DataFrame, run_files: DataFrame, view_path: str, rejected_path: str
) -> DataFrame:
    """Open every landed run and publish each run's default scan table, by run.

    Files that gave no rows are listed in ``rejected_path`` and never fail the job.
    """
    view = view_scans_by_time(conform_scans(imports))
    write_partitioned(view, view_path)
    rejected_files(run_files, imports).write.mode("overwrite").parquet(rejected_path)
    return read_partitioned(imports.sparkSession, view_path, view.schema)


def export_round_trip(scans: DataFrame, write, read) -> DataFrame:
    """Write ``scans`` with ``write()``, read them back with ``read()`` and prove equality."""
    write()
    back = read()
    assert_same_rows(scans, back)
    return back


# ---------------------------------------------------------------------------
# Idempotent merge of newly landed files.
# ---------------------------------------------------------------------------

FILE_KEY = "file_key"


def _file_key(path_col) -> F.Column:
    """A folder-safe key per source file: the SHA-256 of its path."""
    return F.sha2(path_col, 256)


def merged_paths(spark: SparkSession, log_path: str) -> DataFrame:
    """Paths already merged, from the durable merge log (empty when it does not exist yet)."""
    if not path_exists(spark, log_path):
        return spark.createDataFrame([], "file_path string")
    return spark.read.parquet(log_path).select("file_path").distinct()


def _next_batch_no(spark: SparkSession, log_path: str) -> int:
    if not path_exists(spark, log_path):
        return 0
    last = spark.read.parquet(log_path).agg(F.max("batch_no")).first()[0]
    return 0 if last is None else int(last) + 1


def merge_batch(imports: DataFrame, batch: DataFrame, table_path: str, log_path: str, batch_no: int) -> None:
    """Merge the files of ``batch`` (a set of ``file_path`` rows) into the scans table.

    Each file's rows go to their own ``(run_id, file_key)`` folder, written with
    dynamic partition overwrite.  The log then records each path with the runs it
    gave rows for, and :func:`read_merged` reads by a path's latest entry: merging a
    path again replaces all its earlier rows, whatever run they belonged to, even if
    it now gives none.  A stop between the two steps makes the next call merge the
    files again, which replaces rather than duplicates.
    """
    rows = imports.join(batch.select("file_path"), "file_path", "left_semi")
    scans = conform_scans(rows, keep_source=True).withColumn(FILE_KEY, _file_key(F.col("source_file")))
    (
        mark_empty_keys(scans).hint("rebalance", "run_id", FILE_KEY)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id", FILE_KEY)
        .parquet(table_path)
    )
    gave = rows.select("file_path", "run_id").distinct()
    entries = batch.select("file_path").join(gave, "file_path", "left")
    entries.select("file_path", "run_id", F.lit(batch_no).alias("batch_no"), F.lit(time.time_ns()).alias("merged_at")).write.mode(
        "append"
    ).parquet(log_path)


def plan_batches(pending: DataFrame, batch_files: int, first_batch: int) -> DataFrame:
    """Number pending files into batches of ``batch_files`` in arrival order (path breaks ties)."""
    ranked = index_within(pending.select("file_path", "arrived_at"), [], ["arrived_at", "file_path"], "rank")
    batch_no = (F.floor(F.col("rank") / F.lit(batch_files)) + F.lit(first_batch)).cast("long")
    return ranked.select("file_path", batch_no.alias("batch_no"))


def merge_new_files(
    imports: DataFrame,
    run_files: DataFrame,
    table_path: str,
    log_path: str,
    batch_files: int | None = None,
    max_batches: int | None = None,
) -> int:
    """Merge every listed file not yet in the log, in one pass over the imported rows.

    With ``batch_files`` they are merged in arrival order, that many at a time, each
    batch with a pass of its own; a stop then loses less work.

    Returns the number of batches merged.  Safe to stop at any point and call
    again: the log says where to resume, and a batch merged twice is replaced.
    """
    spark = imports.sparkSession
    pending = run_files.join(merged_paths(spark, log_path), "file_path", "left_anti")
    first = _next_batch_no(spark, log_path)
    if batch_files is None:
        planned = materialize(pending.select("file_path", F.lit(first).alias("batch_no")))
    else:
        planned = materialize(plan_batches(pending, batch_files, first))
    last = planned.agg(F.max("batch_no")).first()[0]
    if last is None:
        return 0
    done = 0
    for batch_no in range(first, int(last) + 1):
        if max_batches is not None and done >= max_batches:
            break
        batch = planned.where(F.col("batch_no") == batch_no).select("file_path")
        merge_batch(imports, batch, table_path, log_path, batch_no)
        done += 1
    return done


def read_merged(spark: SparkSession, table_path: str, log_path: str) -> DataFrame:
    """The merged scans: of each file the rows of its latest merge, without the file-key folders."""
    if not path_exists(spark, table_path) or not path_exists(spark, log_path):
        return spark.createDataFrame([], SOURCED_SCANS)
    log = spark.read.parquet(log_path)
    latest = log.groupBy("file_path").agg(F.max("merged_at").alias("merged_at"))
    current = log.join(latest, ["file_path", "merged_at"], "left_semi").select(
        F.col("file_path").alias("source_file"), "run_id"
    )
    return read_partitioned(spark, table_path, SOURCED_SCANS).join(current, ["source_file", "run_id"], "left_semi").select(
        *SOURCED_SCANS.fieldNames()
    )


__all__ = [
    "export_round_trip",
    "ingest_peak_lists",
    "ingest_runs",
    "ingest_traces",
    "load_and_view_runs",
    "merge_batch",
    "merge_new_files",
    "merged_paths",
    "read_merged",
]


def open_run_files(files: DataFrame, table_path: str, report_path: str) -> DataFrame:
    """Store every readable scan of uploaded files, and a report of what each file gave and lost.

    Returns the stored scans: ``file_path``, ``rt_ms``, ``spectrum``.  Each file is its own run.
    """
    opened = materialize_table(open_uploads(files), "opened-files")
    upload_report(opened).write.mode("overwrite").parquet(report_path)
    scans = uploaded_scans(opened)
    scans.write.mode("overwrite").parquet(table_path)
    return files.sparkSession.read.schema(scans.schema).parquet(table_path)


def read_dumps(files: DataFrame, table_path: str) -> DataFrame:
    """Store the scans of files in the original tool's binary form (``file_path``, ``content``).

    Damaged files give no scans and never stop the job.
    """
    scans = uploaded_scans(open_uploads(files, open_dump))
    scans.write.mode("overwrite").parquet(table_path)
    return files.sparkSession.read.schema(scans.schema).parquet(table_path)


def load_run_folders(files: DataFrame, table_path: str, lost_path: str) -> DataFrame:
    """Store the scans of run ``files`` of all formats (``file_path``, ``content``) in one table, and what was lost in another.

    Returns the stored losses: each file that gave no scan, and each damaged line of the
    others with its number and bytes, so that it can be mended and loaded again.
    """
    opened = materialize_table(open_uploads(files, open_any), "opened-files")
    uploaded_scans(opened).write.mode("overwrite").parquet(table_path)
    lost = lost_parts(opened)
    lost.write.mode("overwrite").parquet(lost_path)
    return files.sparkSession.read.schema(lost.schema).parquet(lost_path)


def export_dumps(scans: DataFrame, table_path: str) -> DataFrame:
    """Save the scans of each ``source_file`` in the original tool's binary form.

    One row per file: ``file_path``, ``scans``, ``size_bytes`` and ``content``, the file's
    bytes, with its scans in time order, those without a time first.  A file is one value,
    so its scans have to fit into a task.
    """

    def save(rows: pa.Table) -> pa.Table:
        order = pc.sort_indices(rows, [("rt_ms", "ascending")], null_placement="at_start")
        rows = rows.take(order).combine_chunks()
        content = write_dump(*(pa.concat_arrays(rows[name].chunks) for name in ("rt_ms", "spectrum")))
        return pa.table({"file_path": rows["source_file"][:1], "scans": [len(rows)], "size_bytes": [len(content)], "content": [content]})

    schema = "file_path string, scans bigint, size_bytes bigint, content binary"
    files = scans.select("source_file", "rt_ms", "spectrum").groupBy("source_file").applyInArrow(save, schema)
    files.write.mode("overwrite").parquet(table_path)
    return scans.sparkSession.read.schema(schema).parquet(table_path)


def latest_deliveries(scans: DataFrame) -> DataFrame:
    """Scans without those of files that were delivered again later; needs ``source_file``."""
    path = F.col("source_file")
    replaced = scans.where(path.startswith(REDELIVERED)).select(
        F.concat(F.lit(LANDING), F.substr(path, F.lit(len(REDELIVERED) + 1))).alias("replaced_file")
    )
    return scans.join(replaced.distinct(), path == F.col("replaced_file"), "left_anti")


def replace_redelivered_files(imports: DataFrame, table_path: str) -> DataFrame:
    """Publish a scans table, by run, that holds only the latest delivery of each file.

    A rerun replaces the table.
    """
    write_partitioned(latest_deliveries(conform_scans(imports, keep_source=True)), table_path)
    return read_partitioned(imports.sparkSession, table_path, SOURCED_SCANS)
