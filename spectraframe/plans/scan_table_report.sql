WITH scans AS (
    -- Spectrum from the current column, else the legacy spelling; fields renamed.
    SELECT run_id,
           RetentionTime AS rt_ms,
           list_transform(coalesce(MassSpectrum, Masspectrum),
                          lambda p: {'mz': p.MassToCharge, 'signal': p.Signal}) AS spectrum
    FROM scan_imports
),
summary AS (
    SELECT run_id, rt_ms, spectrum,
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
)
SELECT run_id, rt_ms, idx,
       printf('%.2f', (rt_ms) / 1000.0) AS time_s,
       printf('%.2f', (rt_ms) / 60000.0) AS time_min,
       CASE WHEN spectrum IS NULL THEN NULL
            WHEN len(spectrum) = 0 THEN '[]'
            WHEN len(spectrum) = 1 THEN '[' || coalesce(printf('%.1f', (spectrum[1].mz)::DOUBLE), 'null') || ']'
            WHEN len(spectrum) = 2 THEN '[' || coalesce(printf('%.1f', (spectrum[1].mz)::DOUBLE), 'null') || ', ' || coalesce(printf('%.1f', (spectrum[len(spectrum)].mz)::DOUBLE), 'null') || ']'
            ELSE '[' || coalesce(printf('%.1f', (spectrum[1].mz)::DOUBLE), 'null') || ', … ' || coalesce(printf('%.1f', (spectrum[len(spectrum)].mz)::DOUBLE), 'null') || ']' END AS mz_preview,
       CASE WHEN spectrum IS NULL THEN NULL
            WHEN len(spectrum) = 0 THEN '[]'
            WHEN len(spectrum) = 1 THEN '[' || coalesce(CAST(spectrum[1].signal AS VARCHAR), 'null') || ']'
            WHEN len(spectrum) = 2 THEN '[' || coalesce(CAST(spectrum[1].signal AS VARCHAR), 'null') || ', ' || coalesce(CAST(spectrum[len(spectrum)].signal AS VARCHAR), 'null') || ']'
            ELSE '[' || coalesce(CAST(spectrum[1].signal AS VARCHAR), 'null') || ', … ' || coalesce(CAST(spectrum[len(spectrum)].signal AS VARCHAR), 'null') || ']' END AS signal_preview,
       peak_count, signal_sum
FROM viewed
