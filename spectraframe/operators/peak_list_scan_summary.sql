WITH nested AS (
    SELECT run_id, rt_ms,
           coalesce(list({'mz': mz, 'signal': signal} ORDER BY mz NULLS FIRST, signal NULLS FIRST)
                        FILTER (WHERE mz IS NOT NULL OR signal IS NOT NULL),
                    []::STRUCT(mz FLOAT, signal INTEGER)[]) AS spectrum
    FROM peak_lists
    GROUP BY run_id, rt_ms
)
SELECT run_id, rt_ms, spectrum,
       len(spectrum)::BIGINT AS peak_count,
       list_min(list_transform(spectrum, lambda p: p.mz)) AS mz_min,
       list_max(list_transform(spectrum, lambda p: p.mz)) AS mz_max,
       list_min(list_transform(spectrum, lambda p: p.signal)) AS signal_min,
       list_max(list_transform(spectrum, lambda p: p.signal)) AS signal_max,
       CASE WHEN spectrum IS NULL THEN NULL
            ELSE coalesce(list_sum(list_transform(spectrum, lambda p: p.signal)), 0) END::BIGINT AS signal_sum
FROM nested
