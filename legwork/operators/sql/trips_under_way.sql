-- Statement of what the query returns, over the view jobs (DuckDB dialect).
WITH hours AS (
    SELECT driver_id, unnest(generate_series(
        date_trunc('hour', start_time), date_trunc('hour', end_time - INTERVAL 1 microsecond), INTERVAL 1 hour)) AS hour
    FROM jobs WHERE end_time > start_time
)
SELECT hour, count(*) AS trips, count(DISTINCT driver_id) AS drivers FROM hours GROUP BY hour
