"""Table shapes and the boundary that turns raw imports into typed scans.

Three shapes carry every computation in the library:

* **Scans** - one row per scan: a run, a retention time in milliseconds and the
  mass spectrum as an ordered list of ``(mz, signal)`` peaks.
* **Peaks** - the long form: one row per spectrum element.
* **EICs** - extracted ion chromatograms: one row per run and whole-number m/z
  with the time-ordered ``(rt_ms, signal)`` points where that mass was seen.

Run files come in two layouts that differ only in the spelling of the spectrum
column (``MassSpectrum`` now, ``Masspectrum`` in older files).  Both spellings
are part of the read schema, and :func:`conform_scans` takes the current one
when present, else the older one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PEAK_TYPE = T.StructType(
    [T.StructField("mz", T.FloatType()), T.StructField("signal", T.IntegerType())]
)
SPECTRUM_TYPE = T.ArrayType(PEAK_TYPE)

SCANS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("rt_ms", T.IntegerType()),
        T.StructField("spectrum", SPECTRUM_TYPE),
    ]
)

SOURCED_SCANS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("rt_ms", T.IntegerType()),
        T.StructField("spectrum", SPECTRUM_TYPE),
    ]
)

PEAKS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("rt_ms", T.IntegerType()),
        T.StructField("mz", T.FloatType()),
        T.StructField("signal", T.IntegerType()),
    ]
)

POINT_TYPE = T.StructType(
    [T.StructField("rt_ms", T.IntegerType()), T.StructField("signal", T.IntegerType())]
)
EIC_TYPE = T.ArrayType(POINT_TYPE)

EICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("mz", T.FloatType()),
        T.StructField("eic", EIC_TYPE),
    ]
)

RAW_PEAK_TYPE = T.StructType(
    [
        T.StructField("MassToCharge", T.FloatType()),
        T.StructField("Signal", T.IntegerType()),
    ]
)

# Column names of a run file; the spectrum column has a current and a legacy spelling.
CURRENT_SPECTRUM = "MassSpectrum"
LEGACY_SPECTRUM = "Masspectrum"

IMPORTS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("RetentionTime", T.IntegerType()),
        T.StructField(CURRENT_SPECTRUM, T.ArrayType(RAW_PEAK_TYPE)),
        T.StructField(LEGACY_SPECTRUM, T.ArrayType(RAW_PEAK_TYPE)),
    ]
)

RUN_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("file_format", T.StringType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("acquired_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)


class SchemaError(ValueError):
    """Raised when an input table cannot be read as the expected shape."""


def _numeric(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def _check_spectrum_field(df: DataFrame, name: str) -> None:
    dt = df.schema[name].dataType
    if isinstance(dt, T.NullType):
        return
    if not (isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.StructType)):
        raise SchemaError(f"{name} must be an array of structs, found {dt.simpleString()}")
    fields = {f.name: f.dataType for f in dt.elementType.fields}
    for want in ("MassToCharge", "Signal"):
        if want not in fields or not _numeric(fields[want]):
            raise SchemaError(f"{name} elements need a numeric {want}, found {dt.simpleString()}")


def check_imports(df: DataFrame) -> None:
    """Check the types of a raw import table before anything is computed on it."""
    cols = set(df.columns)
    for need in ("run_id", "RetentionTime"):
        if need not in cols:
            raise SchemaError(f"import table lacks column {need}")
    if not isinstance(df.schema["run_id"].dataType, T.StringType):
        raise SchemaError("run_id must be a string")
    rt = df.schema["RetentionTime"].dataType
    if not isinstance(rt, (T.IntegralType, T.NullType)):
        raise SchemaError(f"RetentionTime must be an integer, found {rt.simpleString()}")
    if CURRENT_SPECTRUM not in cols and LEGACY_SPECTRUM not in cols:
        raise SchemaError("import table has neither spectrum column")
    for name in (CURRENT_SPECTRUM, LEGACY_SPECTRUM):
        if name in cols:
            _check_spectrum_field(df, name)


def _as_peaks(spectrum: Column, element: T.DataType | None) -> Column:
    """Rename each raw element to ``(mz, signal)``, keeping list order.

    When the elements already are ``(MassToCharge float, Signal int)`` in that
    order, a struct cast renames them inside generated code; otherwise each
    element is rebuilt by field name.
    """
    if element == RAW_PEAK_TYPE or (
        isinstance(element, T.StructType)
        and [(f.name, f.dataType) for f in element.fields]
        == [(f.name, f.dataType) for f in RAW_PEAK_TYPE.fields]
    ):
        return spectrum.cast(SPECTRUM_TYPE)
    return F.transform(
        spectrum,
        lambda p: F.struct(
            p["MassToCharge"].cast("float").alias("mz"),
            p["Signal"].cast("int").alias("signal"),
        ),
    )


def _element_type(df: DataFrame) -> T.DataType | None:
    types = {
        df.schema[c].dataType.elementType
        for c in (CURRENT_SPECTRUM, LEGACY_SPECTRUM)
        if c in df.columns and isinstance(df.schema[c].dataType, T.ArrayType)
    }
    return types.pop() if len(types) == 1 else None


def chosen_spectrum(df: DataFrame) -> Column:
    """The spectrum column a row carries: the current spelling, else the legacy one."""
    present = [c for c in (CURRENT_SPECTRUM, LEGACY_SPECTRUM) if c in df.columns]
    cols = [F.col(c) for c in present]
    return cols[0] if len(cols) == 1 else F.coalesce(*cols)


def conform_scans(imports: DataFrame, keep_source: bool = False) -> DataFrame:
    """Raw imports of either layout -> typed Scans (``run_id, rt_ms, spectrum``).

    One output row per input row: nothing is merged or de-duplicated, nulls stay
    null and element order is kept.  With ``keep_source`` the row's file path is
    kept as ``source_file``.
    """
    check_imports(imports)
    cols = [F.col("run_id")]
    if keep_source:
        cols.append(F.col("file_path").alias("source_file"))
    cols += [
        F.col("RetentionTime").cast("int").alias("rt_ms"),
        _as_peaks(chosen_spectrum(imports), _element_type(imports)).alias("spectrum"),
    ]
    return imports.select(*cols)


def empty_spectrum() -> Column:
    return F.array().cast(SPECTRUM_TYPE)


def empty_eic(point_type: T.DataType = POINT_TYPE) -> Column:
    return F.array().cast(T.ArrayType(point_type))
