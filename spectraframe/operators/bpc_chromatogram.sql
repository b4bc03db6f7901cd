WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
based AS (
    SELECT *, list_max(list_transform(spectrum, lambda p: p.signal)) AS base_signal FROM scans
)
SELECT run_id, rt_ms,
       list_min(list_transform(list_filter(spectrum, lambda p: p.signal = base_signal), lambda p: p.mz)) AS base_mz,
       base_signal
FROM based
