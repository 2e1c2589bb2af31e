-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT j.job_id, j.driver_id FROM jobs j
WHERE j.start_state = 'UNLOADED'
  AND EXISTS (SELECT 1 FROM legs l WHERE l.job_id = j.job_id AND l.leg = 1 AND l.type = 'UNLOAD')
