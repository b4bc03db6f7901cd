WITH traces AS (
    SELECT run_id, mz,
           list_sort(list_filter(coalesce(eic, []::STRUCT(rt_ms INTEGER, signal INTEGER)[]),
                                 lambda p: p.rt_ms IS NOT NULL AND p.signal IS NOT NULL)) AS eic
    FROM trace_imports
),
picked AS (
    SELECT * FROM traces r
    WHERE EXISTS (SELECT 1 FROM mass_picks k WHERE k.run_id = r.run_id AND k.mz = r.mz)
)
SELECT run_id, mz, (i - 1)::INTEGER AS idx, eic[i].rt_ms AS rt_ms, eic[i].signal AS signal
FROM picked, unnest(generate_series(1, len(eic))) t(i)
