WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
nonempty AS (
    SELECT * FROM scans WHERE len(spectrum) > 0
),
run_max AS (
    SELECT run_id, max(list_max(list_transform(spectrum, lambda p: p.signal))) AS rmax
    FROM nonempty GROUP BY run_id
),
normalized AS (
    SELECT s.run_id, s.rt_ms,
           list_transform(s.spectrum, lambda p: {'mz': p.mz,
               'signal': CAST(p.signal::DOUBLE / nullif(m.rmax, 0) AS FLOAT)}) AS spectrum
    FROM nonempty s LEFT JOIN run_max m ON s.run_id IS NOT DISTINCT FROM m.run_id
),
peaks AS (
    -- One row per element; an empty or null spectrum leaves one null peak.
    SELECT s.run_id, s.rt_ms, s.spectrum[i].mz AS mz, s.spectrum[i].signal AS signal
    FROM normalized s, unnest(generate_series(1, len(s.spectrum))) t(i)
    UNION ALL
    SELECT run_id, rt_ms, NULL::FLOAT, NULL::INTEGER FROM normalized WHERE coalesce(len(spectrum), 0) = 0
)
SELECT run_id, rt_ms, mz, signal,
       (row_number() OVER (PARTITION BY run_id ORDER BY mz NULLS FIRST, rt_ms NULLS FIRST, signal NULLS FIRST) - 1)::INTEGER AS idx
FROM peaks
