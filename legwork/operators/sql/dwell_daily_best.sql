-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
WITH dwell AS (
    SELECT l.leg_id, l.job_id, j.driver_id, l.leg, l.arrive_time,
           (epoch_us(l.leave_time) - epoch_us(l.arrive_time)) / 1e6 AS dwell_s
    FROM legs l JOIN jobs j ON l.job_id = j.job_id
)
, per_day AS (
    SELECT CAST(arrive_time AS DATE) AS sdate, driver_id, avg(dwell_s) AS work_time_s FROM dwell GROUP BY 1, 2
)
SELECT sdate, day_rank, driver_id, work_time_s FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY sdate ORDER BY work_time_s ASC, driver_id ASC) AS INTEGER) AS day_rank
    FROM per_day
) WHERE day_rank <= 10
