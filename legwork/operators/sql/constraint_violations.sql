-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT 'jobs' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows
FROM (SELECT count(*) AS n FROM jobs GROUP BY job_id HAVING count(*) > 1)
UNION ALL
SELECT 'jobs', 'not_null:job_id', CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:driver_id', CAST(count(*) FILTER (WHERE driver_id IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:start_time', CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:start_state', CAST(count(*) FILTER (WHERE start_state IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:start_xcoord', CAST(count(*) FILTER (WHERE start_xcoord IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:start_ycoord', CAST(count(*) FILTER (WHERE start_ycoord IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:end_time', CAST(count(*) FILTER (WHERE end_time IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:end_state', CAST(count(*) FILTER (WHERE end_state IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:end_xcoord', CAST(count(*) FILTER (WHERE end_xcoord IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'not_null:end_ycoord', CAST(count(*) FILTER (WHERE end_ycoord IS NULL) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'max_length:job_id', CAST(count(*) FILTER (WHERE length(job_id) > 255) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'max_length:driver_id', CAST(count(*) FILTER (WHERE length(driver_id) > 255) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'max_length:start_state', CAST(count(*) FILTER (WHERE length(start_state) > 255) AS BIGINT) FROM jobs
UNION ALL
SELECT 'jobs', 'max_length:end_state', CAST(count(*) FILTER (WHERE length(end_state) > 255) AS BIGINT) FROM jobs
UNION ALL
SELECT 'legs' AS table_name, 'primary_key' AS rule, CAST(coalesce(sum(n), 0) AS BIGINT) AS bad_rows
FROM (SELECT count(*) AS n FROM legs GROUP BY leg_id HAVING count(*) > 1)
UNION ALL
SELECT 'legs', 'not_null:leg_id', CAST(count(*) FILTER (WHERE leg_id IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:job_id', CAST(count(*) FILTER (WHERE job_id IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:leg', CAST(count(*) FILTER (WHERE leg IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:arrive_time', CAST(count(*) FILTER (WHERE arrive_time IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:leave_time', CAST(count(*) FILTER (WHERE leave_time IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:type', CAST(count(*) FILTER (WHERE type IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:xcoord', CAST(count(*) FILTER (WHERE xcoord IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'not_null:ycoord', CAST(count(*) FILTER (WHERE ycoord IS NULL) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'max_length:leg_id', CAST(count(*) FILTER (WHERE length(leg_id) > 255) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'max_length:job_id', CAST(count(*) FILTER (WHERE length(job_id) > 255) AS BIGINT) FROM legs
UNION ALL
SELECT 'legs', 'max_length:type', CAST(count(*) FILTER (WHERE length(type) > 255) AS BIGINT) FROM legs
