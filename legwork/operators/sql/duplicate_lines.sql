-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT raw, count(*) AS copies, count(DISTINCT source_file) AS files
FROM trip_lines
WHERE source_file NOT LIKE '%/%' AND ends_with(source_file, '.txt')
GROUP BY raw HAVING count(*) >= 2
