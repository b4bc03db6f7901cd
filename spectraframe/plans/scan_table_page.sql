WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
summary AS (
    SELECT run_id, rt_ms,
       len(spectrum)::BIGINT AS peak_count,
       list_min(list_transform(spectrum, lambda p: p.mz)) AS mz_min,
       list_max(list_transform(spectrum, lambda p: p.mz)) AS mz_max,
       list_min(list_transform(spectrum, lambda p: p.signal)) AS signal_min,
       list_max(list_transform(spectrum, lambda p: p.signal)) AS signal_max,
       CASE WHEN spectrum IS NULL THEN NULL
            ELSE coalesce(list_sum(list_transform(spectrum, lambda p: p.signal)), 0) END::BIGINT AS signal_sum
    FROM scans
),
viewed AS (
    SELECT *,
       (row_number() OVER (PARTITION BY run_id ORDER BY rt_ms NULLS FIRST, peak_count NULLS FIRST,
           mz_min NULLS FIRST, mz_max NULLS FIRST, signal_min NULLS FIRST, signal_max NULLS FIRST,
           signal_sum NULLS FIRST) - 1)::INTEGER AS idx
    FROM summary
),
placed AS (
    SELECT (row_number() OVER (ORDER BY run_id, idx) - 1)::BIGINT AS pos, * FROM viewed
)
SELECT pos, run_id, rt_ms, idx, peak_count, mz_min, mz_max, signal_min, signal_max, signal_sum
FROM placed WHERE pos BETWEEN 100 AND 149
