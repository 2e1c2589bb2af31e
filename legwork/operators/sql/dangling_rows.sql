-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT 'job_without_legs' AS kind, j.job_id AS id FROM jobs j
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.job_id = j.job_id)
UNION ALL
SELECT 'leg_without_job', l.leg_id FROM legs l
WHERE NOT EXISTS (SELECT 1 FROM jobs j WHERE j.job_id = l.job_id)
