WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
masses AS (
    SELECT s.run_id, count(DISTINCT round(s.spectrum[i].mz, 0)) AS n
    FROM scans s, unnest(generate_series(1, len(s.spectrum))) t(i)
    WHERE s.spectrum[i].mz IS NOT NULL
    GROUP BY s.run_id
)
-- Runs without any mass count 0.
SELECT r.run_id, coalesce(m.n, 0)::BIGINT AS masses_approx
FROM (SELECT DISTINCT run_id FROM scans) r LEFT JOIN masses m USING (run_id)
