"""Small scans tables built by the tests; every row is made up for the tests."""

from __future__ import annotations

from spectraframe.schema import SCANS

# Runs a and b: unsorted rows and peaks, a rounding tie, two peaks in one bin,
# an empty spectrum, a zero signal past one minute, and a sum beyond 16 bits.
TINY = [
    ("a", 2000, [(43.25, 400), (41.0, 50), (42.5, 200)]),
    ("a", 1000, [(41.25, 100), (43.0, 800)]),
    ("a", 3000, []),
    ("a", 61500, [(57.0, 0)]),
    ("b", 1000, [(41.0, 65535), (57.5, 65535)]),
]

# One run per awkward case.
EDGE = [
    ("null_spectrum", 1000, None),
    ("dup_time", 1000, [(41.0, 5)]),
    ("dup_time", 1000, [(42.0, 7)]),
    ("all_zero", 1000, [(41.0, 0)]),
    ("null_signal", 1000, [(41.0, None), (41.25, 5)]),
    ("null_time", None, [(41.0, 5)]),
    ("null_mz", 1000, [(None, 5)]),
    ("bin_edge", 1000, [(42.499996, 1), (42.5, 2)]),
    ("trailing space ", 5, [(100.0, 3)]),
    ("accentué-µL", 6, [(100.5, 4)]),
]


def scans_df(spark, rows):
    return spark.createDataFrame(rows, SCANS)
