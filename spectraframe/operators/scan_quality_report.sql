WITH chosen AS (
    SELECT run_id, RetentionTime AS rt, MassSpectrum AS cur, Masspectrum AS old,
           coalesce(MassSpectrum, Masspectrum) AS spec
    FROM scan_imports
)
SELECT run_id,
       count(*)::BIGINT AS rows,
       count(*) FILTER (WHERE cur IS NULL AND old IS NULL)::BIGINT AS null_spectra,
       count(*) FILTER (WHERE len(spec) = 0)::BIGINT AS empty_spectra,
       count(*) FILTER (WHERE cur IS NULL AND old IS NOT NULL)::BIGINT AS legacy_rows,
       count(*) FILTER (WHERE rt IS NULL)::BIGINT AS null_times,
       (count(*) - count(DISTINCT rt) - count(*) FILTER (WHERE rt IS NULL))::BIGINT AS repeated_times,
       coalesce(sum(len(list_filter(spec, lambda p: p.MassToCharge IS NULL))), 0)::BIGINT AS null_mz,
       coalesce(sum(len(list_filter(spec, lambda p: p.Signal IS NULL))), 0)::BIGINT AS null_signal
FROM chosen GROUP BY run_id
