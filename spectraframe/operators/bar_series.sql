WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
)
SELECT run_id, rt_ms::DOUBLE AS x, spectrum[i].signal::DOUBLE AS y, list_filter(list_transform(range(0, 10), lambda d: printf('%.' || d || 'f', (spectrum[i].mz)::DOUBLE)),
                   lambda t: CAST(t AS FLOAT) = spectrum[i].mz)[1] AS label
FROM scans, unnest(generate_series(1, len(spectrum))) t(i)
