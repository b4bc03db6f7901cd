WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
windows AS (
    SELECT window_id, run_id, floor(lo_ms) AS lo_i, ceil(hi_ms) AS hi_i
    FROM zoom_windows
    WHERE lo_ms IS NOT NULL AND hi_ms IS NOT NULL AND lo_ms <= hi_ms
),
inside AS (
    SELECT w.window_id, s.run_id, s.rt_ms, s.spectrum
    FROM scans s JOIN windows w ON s.run_id = w.run_id AND s.rt_ms BETWEEN w.lo_i AND w.hi_i
)
SELECT window_id, run_id, rt_ms, spectrum FROM inside
