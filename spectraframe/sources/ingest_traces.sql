WITH traces AS (
    SELECT run_id, mz,
           list_sort(list_filter(coalesce(eic, []::STRUCT(rt_ms INTEGER, signal INTEGER)[]),
                                 lambda p: p.rt_ms IS NOT NULL AND p.signal IS NOT NULL)) AS eic
    FROM trace_imports
)
SELECT run_id, mz, eic,
       len(eic)::BIGINT AS point_count,
       list_min(list_transform(eic, lambda p: p.rt_ms)) AS rt_ms_min,
       list_max(list_transform(eic, lambda p: p.rt_ms)) AS rt_ms_max,
       list_min(list_transform(eic, lambda p: p.signal)) AS signal_min,
       list_max(list_transform(eic, lambda p: p.signal)) AS signal_max,
       coalesce(list_sum(list_transform(eic, lambda p: p.signal)), 0)::BIGINT AS signal_sum
FROM traces
