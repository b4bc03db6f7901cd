"""DataFrame operators over Scans, Peaks and EICs."""

from .chromatograms import (
    build_eic,
    clean_traces,
    eic_at,
    eic_summary,
    eic_summary_flat,
    eics_from_peaks,
    trace_picks,
)
from .scans import (
    base_peak,
    drop_empty_scans,
    explode_peaks,
    filter_time_range,
    nest_peaks,
    normalize_signal,
    scan_summary,
    scan_totals,
    spectrum_at,
)
from .series import bar_series, eic_line_series, stacked_series, trace_line_series

__all__ = [
    "bar_series",
    "base_peak",
    "build_eic",
    "clean_traces",
    "drop_empty_scans",
    "eic_at",
    "eic_line_series",
    "eic_summary",
    "eic_summary_flat",
    "eics_from_peaks",
    "explode_peaks",
    "filter_time_range",
    "nest_peaks",
    "normalize_signal",
    "scan_summary",
    "scan_totals",
    "spectrum_at",
    "stacked_series",
    "trace_line_series",
    "trace_picks",
]
