-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT CAST(hour(arrive_time) AS INTEGER) AS hour_of_day, count(*) AS num_legs
FROM legs WHERE arrive_time >= TIMESTAMP '2024-03-24 00:00:00'
GROUP BY 1 ORDER BY num_legs DESC, hour_of_day ASC LIMIT 5
