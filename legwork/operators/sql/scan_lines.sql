-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
SELECT source_file, raw FROM trip_lines
WHERE source_file NOT LIKE '%/%' AND ends_with(source_file, '.txt')
