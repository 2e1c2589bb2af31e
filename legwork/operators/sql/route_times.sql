-- Statement of what the query returns, over the views jobs and legs (DuckDB dialect).
WITH stops AS (SELECT job_id, count(*) AS n FROM legs GROUP BY job_id)
SELECT start_xcoord, start_ycoord, end_xcoord, end_ycoord, count(*) AS trips,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS stops,
       median((epoch_us(end_time) - epoch_us(start_time)) / 1e6) AS median_s
FROM jobs LEFT JOIN stops ON jobs.job_id = stops.job_id
GROUP BY start_xcoord, start_ycoord, end_xcoord, end_ycoord
