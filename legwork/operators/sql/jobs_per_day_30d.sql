-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT CAST(CAST(start_time AS DATE) AS TIMESTAMP) AS sdate, count(*) AS jobs_per_day
FROM jobs WHERE start_time >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY 1 ORDER BY sdate
