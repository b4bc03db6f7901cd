"""Loading run files and the landed-file listing.

Run files are Parquet or JSON Lines holding scans in either spectrum layout.
They are always read with the explicit import schema (both spellings), never by
inference, and their types are checked before any query runs.  A file that
cannot be decoded is skipped rather than failing the load, and a file that gave
no rows is reported by :func:`rejected_files`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schema import IMPORTS, RUN_FILES, check_imports

FORMATS = {"parquet": "parquet", "jsonl": "json", "json": "json"}


def read_run_files(
    spark: SparkSession, paths: str | Sequence[str], fmt: str = "parquet"
) -> DataFrame:
    """Rows of the given run files in the import shape, with the file each came from.

    ``file_path`` is the stored column when the file carries one, else the
    file's own path.  Unreadable files are skipped.
    """
    try:
        source = FORMATS[fmt.lower()]
    except KeyError:
        raise ValueError(f"unsupported run file format {fmt!r}") from None
    reader = spark.read.schema(IMPORTS).option("ignoreCorruptFiles", "true")
    if source == "json":
        reader = reader.option("mode", "DROPMALFORMED")
    df = reader.format(source).load(list(paths) if not isinstance(paths, str) else paths)
    df = df.withColumn("file_path", F.coalesce(F.col("file_path"), F.col("_metadata.file_path")))
    check_imports(df)
    return df


def read_imports(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of imported scan rows (one row per scan read from a run file).

    The types that the files really have are checked first; a table with other ones
    raises :class:`~spectraframe.schema.SchemaError` before any row is read.
    """
    check_imports(spark.read.parquet(path))
    return spark.read.schema(IMPORTS).parquet(path)


def read_run_listing(spark: SparkSession, path: str) -> DataFrame:
    """The table of files that arrived in the landing area."""
    return spark.read.schema(RUN_FILES).parquet(path)


def rejected_files(run_files: DataFrame, imports: DataFrame) -> DataFrame:
    """Listed files that gave no scan rows: unreadable, misnamed, partial or valid but empty.

    Paths compare exactly.  The loaded side is reduced to distinct paths by a
    partial aggregate before the anti join, so it is one row per file.
    """
    loaded = imports.select(F.col("file_path").alias("loaded_path")).distinct()
    out = run_files.join(loaded, F.col("file_path") == F.col("loaded_path"), "left_anti")
    return out.select("file_path", "run_id", "file_format", "size_bytes", "arrived_at")


def landed_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root`` with its size and modification time (content is not read)."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(root)
        .select(F.col("path").alias("file_path"), F.col("length").alias("size_bytes"), "modificationTime")
    )
    return listing
