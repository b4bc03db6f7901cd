WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
totals AS (
    SELECT run_id, rt_ms,
           (100 * CASE WHEN spectrum IS NULL THEN NULL
                  ELSE coalesce(list_sum(list_transform(spectrum, lambda p: p.signal)), 0) END)::BIGINT AS total
    FROM scans
)
SELECT run_id, rt_ms, total FROM totals WHERE total >= 10000000
