"""Structured Streaming jobs: keep scans tables and their views current as run files land.

Every job reads the landing folder as a file stream with the explicit import
schema, skips files that cannot be decoded, and records its progress in a
checkpoint folder, so it can be stopped at any point and started again without
losing or repeating a file.

* Append-only outputs (scans, summaries, peaks, rejected files) use the Parquet
  file sink, whose commit log makes each micro-batch visible exactly once.
* Per-run totals are a streaming aggregation whose state lives in the
  checkpoint; each batch publishes a new version of the current totals.
* Chromatograms and normalized spectra depend on whole runs.  Each batch
  stores its scans in a base table keyed by (run, batch).  Once all landed files
  are stored, the chromatograms of the touched runs are replaced; a run's earlier
  spectra are replaced with the batch that raises its largest signal.  A batch
  replayed after a failure rewrites the same partitions, so replays never
  duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..operators.chromatograms import build_eic, eic_summary
from ..operators.scans import explode_peaks, scale_spectrum, scan_summary
from ..functions import signal_total
from ..plans.joins import measure_side
from ..schema import IMPORTS, RUN_FILES, SCANS, SOURCED_SCANS, conform_scans

DEFAULT_FILES_PER_TRIGGER = 4


def landed_scans(
    spark: SparkSession, landing: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER
) -> DataFrame:
    """Scans (with ``source_file``) of the run files landing in ``landing``, as a stream.

    Files are taken oldest first, ``files_per_trigger`` per micro-batch.
    Undecodable files are skipped.  ``source_file`` is the path stored in the
    rows, else the file's own path.
    """
    raw = (
        spark.readStream.schema(IMPORTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("ignoreCorruptFiles", "true")
        .parquet(landing)
        .withColumn("file_path", F.coalesce(F.col("file_path"), F.col("_metadata.file_path")))
    )
    return conform_scans(raw, keep_source=True)


def landed_listing(spark: SparkSession, listing: str, files_per_trigger: int = DEFAULT_FILES_PER_TRIGGER) -> DataFrame:
    """Rows of the landed-file listing as they are appended to ``listing``."""
    return spark.readStream.schema(RUN_FILES).option("maxFilesPerTrigger", files_per_trigger).parquet(listing)


def stream_run_totals(spark, landing: str, out: str, checkpoint: str, **kw) -> StreamingQuery:
    """Keep per-run totals (scans, peaks, last time, strongest and total signal) current.

    The totals are streaming aggregation state kept in the checkpoint.  Every batch writes
    the full current table as a new version under ``out`` and then announces it, so
    readers (:func:`published_run_totals`) always find a whole table.  Earlier versions
    stay until their owner removes them.
    """
    scans = landed_scans(spark, landing, **kw)
    totals = scans.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("scans"),
        F.coalesce(F.sum(F.array_size("spectrum")), F.lit(0)).cast("long").alias("peaks"),
        F.max("rt_ms").alias("rt_ms_max"),
        F.max(F.array_max("spectrum.signal")).alias("signal_max"),
        F.coalesce(F.sum(signal_total(F.col("spectrum.signal"))), F.lit(0)).cast("long").alias("signal_sum"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/versions/{batch_id}")
        latest = batch.sparkSession.range(batch_id, batch_id + 1, numPartitions=1).toDF("version")
        latest.write.mode("append").parquet(f"{out}/announced")

    return (
        totals.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
        .trigger(availableNow=True)
        .start()
    )


def published_run_totals(spark: SparkSession, out: str) -> DataFrame:
    """The latest whole table that :func:`stream_run_totals` announced under ``out``."""
    latest = spark.read.schema("version bigint").parquet(f"{out}/announced").agg(F.max("version")).first()[0]
    return spark.read.parquet(f"{out}/versions/{latest}")


STORED_SCANS = T.StructType([*SCANS.fields, T.StructField("batch_id", T.LongType())])
MARKED_SCANS = T.StructType([*STORED_SCANS.fields])


def _folder_key() -> Column:
    """The run id as folders keep it: a missing and an empty one share a folder."""
    return F.coalesce("run_id", F.lit(""))


def _on_batches(spark, landing, checkpoint, apply, **kw) -> StreamingQuery:
    """Call ``apply(batch, batch_id)`` with the scans of each micro-batch that has any."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select(*SCANS.fieldNames()).persist()
        try:
            if not batch.isEmpty():
                apply(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        landed_scans(spark, landing, **kw)
        .writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(handle)
        .trigger(availableNow=True)
        .start()
    )
