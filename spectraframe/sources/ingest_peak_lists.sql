WITH nested AS (
    SELECT run_id, rt_ms,
           coalesce(list({'mz': mz, 'signal': signal} ORDER BY mz NULLS FIRST, signal NULLS FIRST)
                        FILTER (WHERE mz IS NOT NULL OR signal IS NOT NULL),
                    []::STRUCT(mz FLOAT, signal INTEGER)[]) AS spectrum
    FROM peak_lists
    GROUP BY run_id, rt_ms
)
SELECT run_id, rt_ms, spectrum FROM nested
