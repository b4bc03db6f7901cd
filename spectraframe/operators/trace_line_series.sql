WITH traces AS (
    SELECT run_id, mz,
           list_sort(list_filter(coalesce(eic, []::STRUCT(rt_ms INTEGER, signal INTEGER)[]),
                                 lambda p: p.rt_ms IS NOT NULL AND p.signal IS NOT NULL)) AS eic
    FROM trace_imports
)
SELECT run_id, mz, (i - 1)::INTEGER AS idx, eic[i].rt_ms::DOUBLE AS x, eic[i].signal::DOUBLE AS y
FROM traces, unnest(generate_series(1, len(eic))) t(i)
WHERE mz IS NOT NULL
