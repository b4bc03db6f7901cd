"""spectraframe: chromatography / mass-spectrometry runs as Spark DataFrames.

Many instrument runs live in one table.  The library loads and exports them,
drops empty scans, normalizes signals, moves between nested spectra, flat peak
tables and extracted ion chromatograms, summarizes scans and chromatograms, and
produces report and plot-ready tables, all as built-in Spark expressions.
"""

from .schema import EICS, IMPORTS, PEAKS, RUN_FILES, SCANS, conform_scans

__all__ = ["EICS", "IMPORTS", "PEAKS", "RUN_FILES", "SCANS", "conform_scans"]
