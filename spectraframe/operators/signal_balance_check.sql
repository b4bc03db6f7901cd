WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
peaks AS (
    -- One row per element; an empty or null spectrum leaves one null peak.
    SELECT s.run_id, s.rt_ms, s.spectrum[i].mz AS mz, s.spectrum[i].signal AS signal
    FROM scans s, unnest(generate_series(1, len(s.spectrum))) t(i)
    UNION ALL
    SELECT run_id, rt_ms, NULL::FLOAT, NULL::INTEGER FROM scans WHERE coalesce(len(spectrum), 0) = 0
),
scan_t AS (
    SELECT run_id, sum(list_sum(list_transform(spectrum, lambda p: p.signal))) AS t FROM scans GROUP BY run_id
),
peak_t AS (
    SELECT run_id, sum(signal) AS t FROM peaks GROUP BY run_id
),
eic_t AS (
    SELECT run_id, sum(signal) FILTER (WHERE rt_ms IS NOT NULL) AS t FROM peaks GROUP BY run_id
)
SELECT s.run_id,
       coalesce(s.t, 0)::BIGINT AS scan_total,
       coalesce(p.t, 0)::BIGINT AS peak_total,
       coalesce(e.t, 0)::BIGINT AS eic_total,
       (coalesce(s.t, 0) = coalesce(p.t, 0) AND coalesce(p.t, 0) = coalesce(e.t, 0)) AS balanced
FROM scan_t s JOIN peak_t p USING (run_id) JOIN eic_t e USING (run_id)
