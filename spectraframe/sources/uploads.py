"""Opening uploaded run files from their bytes.

An upload's name says nothing reliable about its format, so the content decides:
bytes that start with ``PAR1`` are a Parquet file, all others are text with one JSON
object per line.  Files saved by the original desktop tool are binary (see ``dumps``).
Readable scans always load.  What a file lost is reported, and no file stops the job.

Files are decoded piece by piece, so that a large one needs little more memory than its
bytes.  Binary files are the exception: they are decoded column by column.
"""

from __future__ import annotations

import io
import json
from collections.abc import Callable, Iterator
from numbers import Number

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schema import CURRENT_SPECTRUM, LEGACY_SPECTRUM
from .dumps import DumpReader

ROWS_PER_BATCH = 1_000

OPENED = (
    "file_path string, scan struct<rt_ms: int, spectrum: array<struct<mz: float, signal: int>>>, "
    "lost struct<line_number: bigint, line: binary>, scans bigint, lost_lines bigint"
)
PEAK = pa.struct([("mz", pa.float32()), ("signal", pa.int32())])
SCAN = pa.struct([("rt_ms", pa.int32()), ("spectrum", pa.list_(PEAK))])
LINE = pa.struct([("line_number", pa.int64()), ("line", pa.binary())])
OPENED_ARROW = pa.schema(
    [("file_path", pa.string()), ("scan", SCAN), ("lost", LINE), ("scans", pa.int64()), ("lost_lines", pa.int64())]
)

#: Rows that a file gives: ``{"scan": ...}`` or ``{"lost": ...}``.
Rows = Iterator[dict]


class DamagedScan(ValueError):
    """A scan that lacks its time or holds a value of the wrong kind."""


def _whole(value: object) -> int | None:
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, Number) or not -(2**31) <= value < 2**31:
        raise DamagedScan(f"not a 32-bit number: {value!r}")
    return int(value)


def _real(value: object) -> float | None:
    if isinstance(value, bool) or not isinstance(value, Number | None):
        raise DamagedScan(f"not a number: {value!r}")
    return None if value is None else float(value)


def _peaks(spectrum: object) -> list[dict | None] | None:
    if spectrum is None:
        return None
    if not isinstance(spectrum, list) or not all(isinstance(p, dict | None) for p in spectrum):
        raise DamagedScan("a spectrum must be a list of peaks")
    return [p if p is None else {"mz": _real(p.get("MassToCharge")), "signal": _whole(p.get("Signal"))} for p in spectrum]


def _scan(record: object) -> dict:
    if not isinstance(record, dict) or "RetentionTime" not in record:
        raise DamagedScan("not a scan")
    current, legacy = _peaks(record.get(CURRENT_SPECTRUM)), _peaks(record.get(LEGACY_SPECTRUM))
    return {"rt_ms": _whole(record["RetentionTime"]), "spectrum": legacy if current is None else current}


def _no_constant(name: str) -> None:
    raise DamagedScan(f"{name} is not JSON")


def _open_text(content: bytes) -> Rows:
    """Scans and lost lines; lines are lost only from a file that gives scans."""
    held = []
    for number, line in enumerate(io.BytesIO(content), 1):
        if line.strip():
            try:
                scan = _scan(json.loads(line.decode(), parse_constant=_no_constant))
            except (ValueError, OverflowError, RecursionError):
                lost = {"lost": {"line_number": number, "line": line.removesuffix(b"\n").removesuffix(b"\r")}}
                if held is None:
                    yield lost
                else:
                    held.append(lost)
            else:
                yield from held or ()
                held = None
                yield {"scan": scan}


def _open_parquet(content: bytes) -> Rows:
    """All scans of a Parquet file, or none if any of it is damaged: it is checked whole before the first one."""

    def scans() -> Rows:
        file = pq.ParquetFile(io.BytesIO(content))
        wanted = [c for c in ("RetentionTime", CURRENT_SPECTRUM, LEGACY_SPECTRUM) if c in file.schema_arrow.names]
        for batch in file.iter_batches(ROWS_PER_BATCH, columns=wanted):
            yield from ({"scan": _scan(row)} for row in batch.to_pylist())

    try:
        for _ in scans():
            pass
    except (pa.ArrowException, OSError, ValueError, OverflowError):
        return
    yield from scans()


def open_upload(content: bytes) -> Rows:
    """What an uploaded file gives: a Parquet file or JSON Lines."""
    return (_open_parquet if content.startswith(b"PAR1") else _open_text)(content)


def open_dump(content: bytes) -> Rows:
    """All scans of a file in the original tool's binary form, or none if any of it is damaged."""
    try:
        columns = DumpReader(content).columns()
        if CURRENT_SPECTRUM not in columns and LEGACY_SPECTRUM not in columns:
            return
        scans = [_scan(dict(zip(columns, row))) for row in zip(*columns.values())]
    except (ValueError, OverflowError, RecursionError):
        return
    yield from ({"scan": scan} for scan in scans)


def open_any(content: bytes) -> Rows:
    """What a file of any of the three formats gives.

    A binary file starts with a 64-bit count of columns, whose upper half is zero; no JSON
    text holds such bytes.
    """
    return open_dump(content) if content[4:8] == bytes(4) else open_upload(content)


def open_uploads(files: DataFrame, open_file: Callable[[bytes], Rows] = open_upload) -> DataFrame:
    """Every scan of the uploaded ``files`` (``file_path``, ``content``), what they lost, and one row about each file.

    Rows with a ``scan`` are scans, in stored order and with repeats.  Rows with ``lost``
    are damaged lines of files that gave scans: their number in the file, from 1, and their
    bytes.  The one row per file without either carries ``scans``, the number of scans,
    and ``lost_lines``, the number of damaged lines; null or empty content has neither.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["file_path"], batch["content"]):
                path, rows, counts = path.as_py(), [], {"scan": 0, "lost": 0}
                for row in open_file(content.as_py() or b""):
                    counts[next(iter(row))] += 1
                    rows.append({"file_path": path, **row})
                    if len(rows) == ROWS_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(rows, OPENED_ARROW)
                        rows = []
                rows.append({"file_path": path, "scans": counts["scan"], "lost_lines": counts["lost"]})
                yield pa.RecordBatch.from_pylist(rows, OPENED_ARROW)

    return files.select("file_path", F.col("content").cast("binary").alias("content")).mapInArrow(read, OPENED)


def lost_parts(opened: DataFrame) -> DataFrame:
    """What :func:`open_uploads` could not load: whole files (null ``line_number`` and ``line``) and single lines."""
    lines = opened.where("lost is not null").select("file_path", "lost.line_number", "lost.line")
    files = opened.where("scans = 0").selectExpr("file_path", "cast(null as bigint) as line_number", "cast(null as binary) as line")
    return lines.union(files)


def uploaded_scans(opened: DataFrame) -> DataFrame:
    """The scans of :func:`open_uploads`: ``file_path``, ``rt_ms``, ``spectrum``."""
    return opened.where("scan is not null").select("file_path", "scan.rt_ms", "scan.spectrum")


def upload_report(opened: DataFrame) -> DataFrame:
    """One row per file of :func:`open_uploads`: whether it loaded, its scans and its lost lines.

    A file without scans is not loaded, and its lost lines are null.
    """
    loaded = F.col("scans") > 0
    return opened.where("scans is not null").select(
        "file_path", loaded.alias("loaded"), "scans", F.when(loaded, F.col("lost_lines")).alias("lost_lines")
    )
