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
summary AS (
    SELECT run_id, rt_ms, spectrum,
       len(spectrum)::BIGINT AS peak_count,
       list_min(list_transform(spectrum, lambda p: p.mz)) AS mz_min,
       list_max(list_transform(spectrum, lambda p: p.mz)) AS mz_max,
       list_min(list_transform(spectrum, lambda p: p.signal)) AS signal_min,
       list_max(list_transform(spectrum, lambda p: p.signal)) AS signal_max,
       CASE WHEN spectrum IS NULL THEN NULL
            ELSE coalesce(list_sum(list_transform(spectrum, lambda p: p.signal)), 0) END::DOUBLE AS signal_sum
    FROM normalized
)
SELECT *,
       (row_number() OVER (PARTITION BY run_id ORDER BY rt_ms NULLS FIRST, peak_count NULLS FIRST,
           mz_min NULLS FIRST, mz_max NULLS FIRST, signal_min NULLS FIRST, signal_max NULLS FIRST,
           signal_sum NULLS FIRST) - 1)::INTEGER AS idx
FROM summary
