WITH eics AS (
    -- Whole-number bins, halves away from zero; points need a time and a signal.
    SELECT run_id, round(mz, 0)::FLOAT AS mz,
           coalesce(list({'rt_ms': rt_ms, 'signal': signal} ORDER BY rt_ms, signal)
                        FILTER (WHERE rt_ms IS NOT NULL AND signal IS NOT NULL),
                    []::STRUCT(rt_ms INTEGER, signal INTEGER)[]) AS eic
    FROM peak_lists
    GROUP BY run_id, round(mz, 0)::FLOAT
)
SELECT run_id, mz, eic,
       len(eic)::BIGINT AS point_count,
       list_min(list_transform(eic, lambda p: p.rt_ms)) AS rt_ms_min,
       list_max(list_transform(eic, lambda p: p.rt_ms)) AS rt_ms_max,
       list_min(list_transform(eic, lambda p: p.signal)) AS signal_min,
       list_max(list_transform(eic, lambda p: p.signal)) AS signal_max,
       coalesce(list_sum(list_transform(eic, lambda p: p.signal)), 0)::BIGINT AS signal_sum
FROM eics
