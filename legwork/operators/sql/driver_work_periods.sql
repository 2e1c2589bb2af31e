-- Statement of what the query returns, over the view jobs (DuckDB dialect).
WITH trips AS (
    SELECT job_id, driver_id, start_time AS s, end_time AS e FROM jobs WHERE end_time > start_time
),
at_once AS (
    SELECT t.job_id, t.driver_id, t.s, t.e, count(*) AS running
    FROM trips t JOIN trips o ON o.driver_id = t.driver_id AND o.s <= t.s AND o.e > t.s
    GROUP BY ALL
),
earlier AS (
    SELECT *, max(e) OVER (PARTITION BY driver_id ORDER BY s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
    FROM at_once
),
numbered AS (
    SELECT *, sum(CASE WHEN latest IS NULL OR latest < s THEN 1 ELSE 0 END) OVER (PARTITION BY driver_id ORDER BY s) AS n
    FROM earlier
)
SELECT driver_id, min(s) AS period_start, max(e) AS period_end, count(*) AS trips, max(running) AS max_at_once
FROM numbered GROUP BY driver_id, n
