WITH per_file AS (
    SELECT file_path, count(*) AS scans,
           coalesce(sum(len(coalesce(MassSpectrum, Masspectrum))), 0) AS peaks
    FROM scan_imports GROUP BY file_path
)
SELECT f.file_path, f.run_id,
       coalesce(p.scans, 0)::BIGINT AS scans,
       coalesce(p.peaks, 0)::BIGINT AS peaks,
       coalesce(p.scans, 0) > 0 AS loaded,
       floor((epoch_us(f.arrived_at) - epoch_us(f.acquired_at)) / 1000000.0)::BIGINT AS lag_s
FROM run_files f LEFT JOIN per_file p ON f.file_path = p.file_path
