WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
run_max AS (
    SELECT run_id, max(list_max(list_transform(spectrum, lambda p: p.signal))) AS rmax
    FROM scans GROUP BY run_id
),
normalized AS (
    SELECT s.run_id, s.rt_ms,
           list_transform(s.spectrum, lambda p: {'mz': p.mz,
               'signal': CAST(p.signal::DOUBLE / nullif(m.rmax, 0) AS FLOAT)}) AS spectrum
    FROM scans s LEFT JOIN run_max m ON s.run_id IS NOT DISTINCT FROM m.run_id
),
npeaks AS (
    -- One row per element; an empty or null spectrum leaves one null peak.
    SELECT s.run_id, s.rt_ms, s.spectrum[i].mz AS mz, s.spectrum[i].signal AS signal
    FROM normalized s, unnest(generate_series(1, len(s.spectrum))) t(i)
    UNION ALL
    SELECT run_id, rt_ms, NULL::FLOAT, NULL::INTEGER FROM normalized WHERE coalesce(len(spectrum), 0) = 0
),
eics AS (
    -- Whole-number bins, halves away from zero; points need a time and a signal.
    SELECT run_id, round(mz, 0)::FLOAT AS mz,
           coalesce(list({'rt_ms': rt_ms, 'signal': signal} ORDER BY rt_ms, signal)
                        FILTER (WHERE rt_ms IS NOT NULL AND signal IS NOT NULL),
                    []::STRUCT(rt_ms INTEGER, signal FLOAT)[]) AS eic
    FROM npeaks
    GROUP BY run_id, round(mz, 0)::FLOAT
)
SELECT run_id, mz, (i - 1)::INTEGER AS idx, eic[i].rt_ms::DOUBLE AS x, eic[i].signal::DOUBLE AS y
FROM eics, unnest(generate_series(1, len(eic))) t(i)
WHERE mz IS NOT NULL
