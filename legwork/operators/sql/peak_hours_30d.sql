-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT count(*) AS num_legs, date_trunc('hour', arrive_time) AS hour,
       date_trunc('day', date_trunc('hour', arrive_time)) AS sdate
FROM legs WHERE arrive_time >= TIMESTAMP '2024-03-01 00:00:00'
GROUP BY 2 ORDER BY num_legs DESC, hour ASC LIMIT 5
