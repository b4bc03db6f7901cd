WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
totals AS (
    SELECT run_id, coalesce(list_sum(list_transform(spectrum, lambda p: p.signal)), 0)::BIGINT AS total
    FROM scans WHERE spectrum IS NOT NULL
),
ranked AS (
    SELECT run_id, list_sort(list(total)) AS v, count(*) AS n FROM totals GROUP BY run_id
)
-- The value whose ascending rank is ceil(q * n).
SELECT run_id,
       v[greatest(1, ceil(0.25 * n)::BIGINT)] AS q25,
       v[greatest(1, ceil(0.5 * n)::BIGINT)] AS q50,
       v[greatest(1, ceil(0.75 * n)::BIGINT)] AS q75
FROM ranked
