"""Ready-to-run jobs over a folder of input tables.

Each job takes a Spark session and the folder that holds the input tables as
``<name>.parquet`` (``scan_imports``, ``run_files``, ``peak_lists``,
``trace_imports``, ``scan_picks``, ``mass_picks``, ``zoom_windows``) and
returns a DataFrame.  Jobs that write tables put them in a fresh folder under
the session's ``spark.checkpoint.dir`` and return the rows read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .operators.chromatograms import (
    build_eic as _build_eic,
    eic_at as _eic_at,
    eic_summary as _eic_summary,
    eic_summary_flat as _eic_summary_flat,
    eics_from_peaks,
    quantify_traces as _quantify_traces,
    trace_picks as _trace_picks,
)
from .operators.labels import mz_labels as _mz_labels
from .operators.labels import scan_time_labels as _scan_time_labels
from .operators.matching import find_matching_scans as _find_matching_scans
from .operators.reports import (
    approx_distinct_masses as _approx_distinct_masses,
    approx_tic_quantiles as _approx_tic_quantiles,
    eic_table_report as _eic_table_report,
    file_load_report as _file_load_report,
    peak_table_report as _peak_table_report,
    run_overview as _run_overview,
    scan_quality_report as _scan_quality_report,
    scan_table_report as _scan_table_report,
    signal_balance_check as _signal_balance_check,
)
from .operators.scans import (
    base_peak,
    drop_empty_scans as _drop_empty_scans,
    explode_peaks as _explode_peaks,
    filter_time_range as _filter_time_range,
    nest_peaks as _nest_peaks,
    normalize_signal as _normalize_signal,
    scan_summary as _scan_summary,
    scan_totals as _scan_totals,
    spectrum_at as _spectrum_at,
)
from .operators.series import (
    bar_series as _bar_series,
    eic_line_series as _eic_line_series,
    stacked_series as _stacked_series,
    trace_line_series as _trace_line_series,
)
from .plans.views import scan_table_page as _scan_table_page, view, view_eics_by_mz as _view_eics_by_mz, view_peaks, view_scans_by_time as _view_scans_by_time
from .plans.workspace import new_folder
from .schema import EICS, PEAKS, RUN_FILES, SCANS, conform_scans as _conform_scans
from .sources import ingest
from .sources.readers import read_imports, rejected_files as _rejected_files
from .sources.uploads import open_uploads, upload_report
from .sources.writers import read_partitioned, read_runs_json, write_runs_json, write_runs_parquet

PICKS_BY_TIME = "pick_id bigint, run_id string, rt_ms int, picked_at timestamp"
PICKS_BY_MASS = "pick_id bigint, run_id string, mz float, picked_at timestamp"
ZOOM_WINDOWS = "window_id bigint, run_id string, lo_ms double, hi_ms double"

# Page of the default scan table served by the paging job.
PAGE_OFFSET, PAGE_SIZE = 100, 50
# Scaled total ion current (100 x signal total) a scan must reach to be reported.
TIC_PERCENT_THRESHOLD = 10_000_000


def _path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imported scan rows, read with the explicit two-layout schema and type-checked."""
    return read_imports(spark, _path(tables_dir, "scan_imports"))


def scans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The imported rows conformed to Scans."""
    return _conform_scans(imports(spark, tables_dir))


def saved_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The views that users saved on runs, with their display settings."""
    return spark.read.parquet(_path(tables_dir, "saved_views"))


def run_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of files that arrived in the landing area."""
    return spark.read.schema(RUN_FILES).parquet(_path(tables_dir, "run_files"))


def uploaded_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run files that users uploaded, as paths and bytes."""
    return _table(spark, tables_dir, "uploaded_files", "file_path string, content binary")


def peak_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Peaks exported in long form, one row per peak."""
    return spark.read.schema(PEAKS).parquet(_path(tables_dir, "peak_lists"))


def trace_imports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chromatograms recorded directly, one row per trace."""
    return spark.read.schema(EICS).parquet(_path(tables_dir, "trace_imports"))


def _table(spark: SparkSession, tables_dir: str, name: str, ddl: str) -> DataFrame:
    return spark.read.schema(ddl).parquet(_path(tables_dir, name))


# --- scans --------------------------------------------------------------------


def conform_scans(spark, tables_dir):
    """Imported scan rows of either layout as typed scans."""
    return scans(spark, tables_dir)


def drop_empty_scans(spark, tables_dir):
    """Scans whose spectrum holds at least one element."""
    return _drop_empty_scans(scans(spark, tables_dir))


def explode_peaks(spark, tables_dir):
    """One row per peak, with a null placeholder for scans without peaks."""
    return _explode_peaks(scans(spark, tables_dir))


def normalize_signal(spark, tables_dir):
    """Spectra with every signal divided by its run's largest signal."""
    return _normalize_signal(scans(spark, tables_dir))


def nest_peaks(spark, tables_dir):
    """Peaks regrouped into one spectrum per run and time (scans sharing a time merge)."""
    return _nest_peaks(_explode_peaks(scans(spark, tables_dir)))


def scan_summary(spark, tables_dir):
    """Every scan with its six measures (count, m/z range, signal range, total ion current)."""
    return _scan_summary(scans(spark, tables_dir))


def scan_totals(spark, tables_dir):
    """Total ion chromatogram: one signal total per scan."""
    return _scan_totals(scans(spark, tables_dir))


def tic_percent_report(spark, tables_dir):
    """Scans whose total ion current times 100 reaches the report threshold."""
    return _scan_totals(scans(spark, tables_dir), min_total=TIC_PERCENT_THRESHOLD, percent=True)


def bpc_chromatogram(spark, tables_dir):
    """Base peak chromatogram: each scan's strongest signal and its m/z."""
    return base_peak(scans(spark, tables_dir))


def convert_time(spark, tables_dir):
    """Each scan's retention time in milliseconds, seconds and minutes."""
    from .functions import convert_time as to_unit

    return scans(spark, tables_dir).select(
        "run_id",
        "rt_ms",
        to_unit("rt_ms", "millisecond").alias("t_ms"),
        to_unit("rt_ms", "second").alias("t_s"),
        to_unit("rt_ms", "minute").alias("t_min"),
    )


def filter_time_range(spark, tables_dir):
    """Scans inside each zoom window of their run."""
    windows = _table(spark, tables_dir, "zoom_windows", ZOOM_WINDOWS)
    return _filter_time_range(scans(spark, tables_dir), windows)


def spectrum_at(spark, tables_dir):
    """Peaks of the scans named by the scan picks, in stored order."""
    picks = _table(spark, tables_dir, "scan_picks", PICKS_BY_TIME)
    return _spectrum_at(scans(spark, tables_dir), picks)


def find_matching_scans(spark, tables_dir):
    """The scans of all runs whose spectra are most similar to each picked scan's."""
    picks = _table(spark, tables_dir, "scan_picks", PICKS_BY_TIME)
    return _find_matching_scans(scans(spark, tables_dir), picks)


def stacked_series(spark, tables_dir):
    """Each peak with the signal total of the peaks stacked below it."""
    return _stacked_series(_explode_peaks(scans(spark, tables_dir)))


def bar_series(spark, tables_dir):
    """Plot bars: one per peak, at the scan time, as high as the signal, labelled by m/z."""
    return _bar_series(scans(spark, tables_dir))


def zoomed_bar_series(spark, tables_dir):
    """Plot bars of the scans inside each zoom window."""
    windows = _table(spark, tables_dir, "zoom_windows", ZOOM_WINDOWS)
    return _bar_series(_filter_time_range(scans(spark, tables_dir), windows))


# --- chromatograms --------------------------------------------------------------


def build_eic(spark, tables_dir):
    """Extracted ion chromatograms: per run and whole-number m/z, the time-ordered points."""
    return _build_eic(scans(spark, tables_dir))


def eic_summary(spark, tables_dir):
    """Chromatograms with point count, time range, signal range and total."""
    return _eic_summary(_build_eic(scans(spark, tables_dir)))


def eic_summary_flat(spark, tables_dir):
    """Chromatogram measures per run and bin, aggregated without point lists."""
    return _eic_summary_flat(_explode_peaks(scans(spark, tables_dir)))


def eic_at(spark, tables_dir):
    """Points of the chromatograms named by the mass picks."""
    picks = _table(spark, tables_dir, "mass_picks", PICKS_BY_MASS)
    return _eic_at(scans(spark, tables_dir), picks)


def eic_line_series(spark, tables_dir):
    """Plot lines: one time-ordered series per run and whole-number m/z."""
    return _eic_line_series(scans(spark, tables_dir))


def normalized_eic_line_series(spark, tables_dir):
    """Plot lines of chromatograms built from run-normalized signals."""
    return _eic_line_series(_normalize_signal(scans(spark, tables_dir)))


def zoomed_eic_summary(spark, tables_dir):
    """Chromatograms with measures, built from the scans inside each zoom window."""
    windows = _table(spark, tables_dir, "zoom_windows", ZOOM_WINDOWS)
    inside = _filter_time_range(scans(spark, tables_dir), windows)
    return _eic_summary(eics_from_peaks(_explode_peaks(inside), group=("window_id", "run_id")))


def peak_list_eics(spark, tables_dir):
    """Chromatograms with measures built from long-form peak exports."""
    return _eic_summary(eics_from_peaks(peak_lists(spark, tables_dir)))


def peak_list_scan_summary(spark, tables_dir):
    """Long-form peak exports nested into scans, with the six measures."""
    return _scan_summary(_nest_peaks(peak_lists(spark, tables_dir)))


def trace_line_series(spark, tables_dir):
    """Plot lines of directly recorded chromatograms."""
    return _trace_line_series(trace_imports(spark, tables_dir))


def trace_picks(spark, tables_dir):
    """Points of the recorded chromatograms named by the mass picks."""
    picks = _table(spark, tables_dir, "mass_picks", PICKS_BY_MASS)
    return _trace_picks(trace_imports(spark, tables_dir), picks)


# --- views and reports ----------------------------------------------------------


def view_scans_by_time(spark, tables_dir):
    """The default run view: scans with measures and their position in time order."""
    return _view_scans_by_time(scans(spark, tables_dir))


def view_peaks_by_time(spark, tables_dir):
    """Peak table with each peak's position in time order within its run."""
    return view_peaks(scans(spark, tables_dir), "time")


def view_peaks_by_mz(spark, tables_dir):
    """Peak table with each peak's position in m/z order within its run."""
    return view_peaks(scans(spark, tables_dir), "mz")


def view_eics_by_mz(spark, tables_dir):
    """Chromatograms with measures and their position in m/z order within the run."""
    return _view_eics_by_mz(scans(spark, tables_dir))


def view_norm_scans_by_time(spark, tables_dir):
    """Default view after dropping empty scans and normalizing signals."""
    return view(scans(spark, tables_dir), filter_null=True, normalize=True, sort="time")


def view_norm_peaks_by_time(spark, tables_dir):
    """Normalized peak table in time order, empty scans dropped."""
    return view(scans(spark, tables_dir), filter_null=True, normalize=True, sort="time", explode=True)


def view_norm_peaks_by_mz(spark, tables_dir):
    """Normalized peak table in m/z order, empty scans dropped."""
    return view(scans(spark, tables_dir), filter_null=True, normalize=True, sort="mz", explode=True)


def view_norm_eics_by_mz(spark, tables_dir):
    """Chromatograms of normalized signals, empty scans dropped."""
    return view(scans(spark, tables_dir), filter_null=True, normalize=True, sort="mz")


def view_filtered_eics_by_mz(spark, tables_dir):
    """Chromatograms of raw signals after dropping empty scans."""
    return view(scans(spark, tables_dir), filter_null=True, sort="mz")


def view_any_settings(spark, tables_dir, filter_null=True, normalize=False, sort="time", explode=True):
    """Any of the sixteen view settings; by default peaks by time after dropping empty scans."""
    return view(
        scans(spark, tables_dir), filter_null=filter_null, normalize=normalize, sort=sort, explode=explode
    )


def scan_table_report(spark, tables_dir):
    """Labelled rows of the default scan table: time labels and spectrum previews."""
    return _scan_table_report(_view_scans_by_time(scans(spark, tables_dir)))


def eic_table_report(spark, tables_dir):
    """Labelled rows of the chromatogram table: m/z label and point previews."""
    return _eic_table_report(scans(spark, tables_dir))


def peak_table_report(spark, tables_dir):
    """Labelled rows of the peak table in time order."""
    return _peak_table_report(view_peaks(scans(spark, tables_dir), "time"))


def scan_table_page(spark, tables_dir):
    """One page (positions 100 to 149) of the default scan table, runs in id order."""
    rows = _scan_table_page(scans(spark, tables_dir), PAGE_OFFSET, PAGE_SIZE)
    return rows.select(
        "pos", "run_id", "rt_ms", "idx", "peak_count", "mz_min", "mz_max", "signal_min", "signal_max", "signal_sum"
    )


def run_overview(spark, tables_dir):
    """One line per run: counts, time range, strongest and total signal, distinct masses."""
    return _run_overview(scans(spark, tables_dir))


def approx_distinct_masses(spark, tables_dir):
    """Approximate distinct whole-number masses per run, from HLL sketches."""
    return _approx_distinct_masses(scans(spark, tables_dir))


def approx_tic_quantiles(spark, tables_dir):
    """Approximate quartiles of each run's per-scan total ion current."""
    return _approx_tic_quantiles(scans(spark, tables_dir))


def scan_quality_report(spark, tables_dir):
    """Per-run data quality counts over the raw imports."""
    return _scan_quality_report(imports(spark, tables_dir))


def signal_balance_check(spark, tables_dir):
    """Per run, whether total signal agrees between scans, peaks and chromatograms."""
    return _signal_balance_check(scans(spark, tables_dir))


def file_load_report(spark, tables_dir):
    """Per landed file: scans and peaks it gave, whether it loaded, arrival lag."""
    return _file_load_report(run_files(spark, tables_dir), imports(spark, tables_dir))


def rejected_files(spark, tables_dir):
    """Landed files that gave no scan rows."""
    return _rejected_files(run_files(spark, tables_dir), imports(spark, tables_dir))


# --- jobs that write tables -------------------------------------------------------


def ingest_runs(spark, tables_dir):
    """All imported rows stored as one scans table partitioned by run; rejected files listed."""
    out = new_folder(spark, "ingest_runs")
    return ingest.ingest_runs(
        imports(spark, tables_dir), run_files(spark, tables_dir), f"{out}/scans", f"{out}/rejected"
    )


def load_and_view_runs(spark, tables_dir):
    """The default view of every run stored partitioned by run; rejected files listed."""
    out = new_folder(spark, "load_and_view_runs")
    return ingest.load_and_view_runs(
        imports(spark, tables_dir), run_files(spark, tables_dir), f"{out}/view", f"{out}/rejected"
    )


def ingest_peak_lists(spark, tables_dir):
    """Long-form peak exports nested into scans and stored partitioned by run."""
    out = new_folder(spark, "ingest_peak_lists")
    return ingest.ingest_peak_lists(peak_lists(spark, tables_dir), f"{out}/scans")


def ingest_traces(spark, tables_dir):
    """Recorded chromatograms cleaned, measured and stored partitioned by run."""
    out = new_folder(spark, "ingest_traces")
    return ingest.ingest_traces(trace_imports(spark, tables_dir), f"{out}/traces")


def export_runs_parquet(spark, tables_dir):
    """Scans exported to Parquet by run, read back and checked against the input."""
    data = scans(spark, tables_dir)
    path = f"{new_folder(spark, 'export_runs_parquet')}/runs"
    return ingest.export_round_trip(
        data, lambda: write_runs_parquet(data, path), lambda: read_partitioned(spark, path, SCANS)
    )


def export_runs_json(spark, tables_dir):
    """Scans exported as JSON Lines, read back and checked against the input."""
    data = scans(spark, tables_dir)
    path = f"{new_folder(spark, 'export_runs_json')}/runs"
    return ingest.export_round_trip(
        data, lambda: write_runs_json(data, path), lambda: read_runs_json(spark, path, SCANS)
    )


def merge_new_files(spark, tables_dir):
    """Merge all listed files that the scans table lacks, in one pass over the imported rows."""
    out = new_folder(spark, "merge_new_files")
    table, log = f"{out}/scans", f"{out}/merged_files"
    ingest.merge_new_files(imports(spark, tables_dir), run_files(spark, tables_dir), table, log)
    return ingest.read_merged(spark, table, log)


def scan_time_labels(spark, tables_dir):
    """Every scan's time in the unit and precision of each saved view of its run, or the defaults."""
    return _scan_time_labels(scans(spark, tables_dir), saved_views(spark, tables_dir))


def mz_labels(spark, tables_dir):
    """Every peak's m/z at the precision of each saved view of its run, or the default."""
    return _mz_labels(scans(spark, tables_dir), saved_views(spark, tables_dir))


# --- uploads and redeliveries ---------------------------------------------------


def open_run_files(spark, tables_dir):
    """Every readable scan of the uploaded run files, stored beside a report on each file."""
    folder = new_folder(spark, "uploaded-runs")
    return ingest.open_run_files(uploaded_files(spark, tables_dir), f"{folder}/scans", f"{folder}/report")


def uploaded_file_report(spark, tables_dir):
    """Per uploaded file: whether it opened, its scans and its damaged lines."""
    return upload_report(open_uploads(uploaded_files(spark, tables_dir)))


def run_dumps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files saved by the original desktop tool, with their bytes."""
    return spark.read.schema("file_path string, content binary").parquet(_path(tables_dir, "run_dumps"))


def read_bincode_runs(spark, tables_dir):
    """Every scan of the files in the original tool's binary form."""
    return ingest.read_dumps(run_dumps(spark, tables_dir), new_folder(spark, "dumped-scans"))


def load_run_folders(spark, tables_dir):
    """Load uploaded files and binary dumps into one scans table; returns the files and lines that were lost."""
    folder = new_folder(spark, "run-folders")
    files = uploaded_files(spark, tables_dir).select("file_path", "content").union(run_dumps(spark, tables_dir))
    return ingest.load_run_folders(files, f"{folder}/scans", f"{folder}/lost")


def export_runs_binary(spark, tables_dir):
    """Every landed run file in the original tool's binary form, with its bytes."""
    found = _conform_scans(imports(spark, tables_dir), keep_source=True)
    return ingest.export_dumps(found, new_folder(spark, "binary-runs"))


def quantify_traces(spark, tables_dir):
    """The main peak of every recorded chromatogram: apex, extent and area."""
    return _quantify_traces(trace_imports(spark, tables_dir))


def replace_redelivered_files(spark, tables_dir):
    """The scans table with only the latest delivery of each run file."""
    return ingest.replace_redelivered_files(imports(spark, tables_dir), new_folder(spark, "latest-scans"))
