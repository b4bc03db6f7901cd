"""All sixteen view settings against a plain-Python computation of the same view."""

from __future__ import annotations

import itertools
import math

from collections import Counter

import numpy as np
import pytest
from compare import _norm, spark_rows
from fixtures import EDGE, TINY, scans_df

from spectraframe.plans.views import view

ROWS = TINY + EDGE + [TINY[0]]  # a repeated scan as well


def _key(v):
    """Ascending order with nulls first."""
    return (0, 0) if v is None else (1, v)


def _f32(x):
    return None if x is None else float(np.float32(x))


def _bin(mz):
    if mz is None:
        return None
    m = float(np.float32(mz))
    return _f32(math.copysign(math.floor(abs(m) + 0.5), m))


def _scans(filter_null, normalize):
    scans = [(r, t, None if s is None else [(_f32(m), g) for m, g in s]) for r, t, s in ROWS]
    if filter_null:
        scans = [x for x in scans if x[2]]
    if normalize:
        tops = {}
        for r, _, s in scans:
            for _, g in s or []:
                if g is not None:
                    tops[r] = max(tops.get(r, g), g)
        out = []
        for r, t, s in scans:
            top = tops.get(r)
            def norm(g):
                return None if g is None or not top else _f32(g / top)
            out.append((r, t, None if s is None else [(m, norm(g)) for m, g in s]))
        scans = out
    return scans


def _positions(rows, keyf):
    by_run = {}
    for row in rows:
        by_run.setdefault(row[0], []).append(row)
    out = []
    for run_rows in by_run.values():
        for i, row in enumerate(sorted(run_rows, key=keyf)):
            out.append((*row, i))
    return out


def _measures(values):
    present = [v for v in values if v is not None]
    return (min(present) if present else None, max(present) if present else None)


def expected(filter_null, normalize, sort, explode):
    scans = _scans(filter_null, normalize)
    if explode:
        peaks = [(r, t, m, g) for r, t, s in scans for m, g in (s or [(None, None)])]
        if sort == "time":
            return _positions(peaks, lambda p: (_key(p[1]), _key(p[2]), _key(p[3])))
        return _positions(peaks, lambda p: (_key(p[2]), _key(p[1]), _key(p[3])))
    if sort == "time":
        summary = []
        for r, t, s in scans:
            if s is None:
                summary.append((r, t, None, None, None, None, None, None, None))
                continue
            mz = _measures([m for m, _ in s])
            sig = _measures([g for _, g in s])
            total = sum(g for _, g in s if g is not None)
            total = float(total) if normalize else total
            peaks = tuple((m, g) for m, g in s)
            summary.append((r, t, peaks, len(s), *mz, *sig, total))
        return _positions(summary, lambda x: tuple(_key(v) for v in (x[1], *x[3:])))
    eics = {}
    for r, t, s in scans:
        for m, g in s or [(None, None)]:
            points = eics.setdefault((r, _bin(m)), [])
            if t is not None and g is not None:
                points.append((t, g))
    rows = []
    for (r, b), points in eics.items():
        points = sorted(points)
        times, sig = _measures([p[0] for p in points]), _measures([p[1] for p in points])
        total = sum(p[1] for p in points)
        total = float(total) if normalize else total
        rows.append((r, b, tuple(points), len(points), *times, *sig, total))
    return _positions(rows, lambda x: _key(x[1]))


@pytest.fixture(scope="module")
def scans(spark):
    return scans_df(spark, ROWS)


@pytest.mark.parametrize(
    "filter_null,normalize,sort,explode",
    list(itertools.product([False, True], [False, True], ["time", "mz"], [False, True])),
)
def test_view_setting(scans, filter_null, normalize, sort, explode):
    got = spark_rows(view(scans, filter_null=filter_null, normalize=normalize, sort=sort, explode=explode))
    want = spark_rows_from(expected(filter_null, normalize, sort, explode))
    assert sum(want.values()) > 10
    assert got == want


def spark_rows_from(rows):
    return Counter(_norm(tuple(r)) for r in rows)


def test_view_rejects_unknown_sort(scans):
    with pytest.raises(ValueError):
        view(scans, sort="intensity")
