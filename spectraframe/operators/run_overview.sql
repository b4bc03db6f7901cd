WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
per_run AS (
    SELECT run_id,
           count(*)::BIGINT AS scans,
           count(*) FILTER (WHERE coalesce(len(spectrum), 0) = 0)::BIGINT AS empty_scans,
           coalesce(sum(len(spectrum)), 0)::BIGINT AS peaks,
           min(rt_ms) AS rt_ms_min,
           max(rt_ms) AS rt_ms_max,
           max(list_max(list_transform(spectrum, lambda p: p.signal))) AS signal_max,
           coalesce(sum(list_sum(list_transform(spectrum, lambda p: p.signal))), 0)::BIGINT AS signal_sum
    FROM scans GROUP BY run_id
),
masses AS (
    SELECT s.run_id, count(DISTINCT round(s.spectrum[i].mz, 0))::BIGINT AS masses
    FROM scans s, unnest(generate_series(1, len(s.spectrum))) t(i)
    GROUP BY s.run_id
)
SELECT p.*, coalesce(m.masses, 0)::BIGINT AS masses
FROM per_run p LEFT JOIN masses m ON p.run_id IS NOT DISTINCT FROM m.run_id
