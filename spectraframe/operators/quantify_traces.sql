with traces as (
    select row_number() over () as trace, run_id, mz, eic from trace_imports
), points as (
    select trace, p.rt_ms as rt_ms, p.signal as signal,
           row_number() over (partition by trace order by p.rt_ms, p.signal) as place
    from (select trace, unnest(eic) as p from traces)
    where p.rt_ms is not null and p.signal is not null
), apexes as (
    select trace, arg_min(place, (-signal, place)) as apex, max(signal) as apex_signal,
           arg_min(rt_ms, (-signal, place)) as apex_ms
    from points group by trace
), edges as (
    select trace, any_value(apex) as apex,
           coalesce(max(place) filter (signal::bigint * 10 < apex_signal and place < apex), 0) as before,
           coalesce(min(place) filter (signal::bigint * 10 < apex_signal and place > apex), 1 << 30) as after
    from points join apexes using (trace) group by trace
), strips as (
    select trace, rt_ms, (rt_ms - lag(rt_ms) over w)::bigint * (signal::bigint + lag(signal) over w) as strip
    from points join edges using (trace)
    where place > before and place < after
    window w as (partition by trace order by place)
), peaks as (
    select trace, min(rt_ms) as start_ms, max(rt_ms) as end_ms, coalesce(sum(strip), 0)::double / 2000 as area
    from strips group by trace
)
select run_id, mz, apex_ms, apex_signal, start_ms, end_ms, area
from traces left join apexes using (trace) left join peaks using (trace)
