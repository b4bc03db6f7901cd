WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
picked AS (
    SELECT * FROM scans s
    WHERE EXISTS (SELECT 1 FROM scan_picks k WHERE k.run_id = s.run_id AND k.rt_ms = s.rt_ms)
)
SELECT run_id, rt_ms, (i - 1)::INTEGER AS idx, spectrum[i].mz AS mz, spectrum[i].signal::DOUBLE AS signal
FROM picked, unnest(generate_series(1, len(spectrum))) t(i)
