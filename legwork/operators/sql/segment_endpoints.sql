-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
WITH stops AS (
    SELECT l.job_id, j.driver_id, l.leg, l.arrive_time, l.leave_time, l.xcoord, l.ycoord,
           j.start_time, j.start_xcoord, j.start_ycoord, j.end_time, j.end_xcoord, j.end_ycoord,
           lag(l.leg) OVER w AS prev_leg, lead(l.leg) OVER w AS next_leg,
           lag(l.xcoord) OVER w AS prev_x, lag(l.ycoord) OVER w AS prev_y,
           lag(l.leave_time) OVER w AS prev_leave
    FROM legs l JOIN jobs j ON l.job_id = j.job_id
    WINDOW w AS (PARTITION BY l.job_id ORDER BY l.leg)
),
seg AS (
    SELECT job_id, driver_id, CAST(leg AS INTEGER) AS end_leg_id,
           CASE WHEN prev_leg IS NULL THEN start_xcoord ELSE prev_x END AS from_x,
           CASE WHEN prev_leg IS NULL THEN start_ycoord ELSE prev_y END AS from_y,
           xcoord AS to_x, ycoord AS to_y,
           CASE WHEN prev_leg IS NULL THEN start_time ELSE prev_leave END AS depart_time,
           arrive_time
    FROM stops
    UNION ALL
    SELECT job_id, driver_id, 999, xcoord, ycoord, end_xcoord, end_ycoord, leave_time, end_time
    FROM stops WHERE next_leg IS NULL
)
SELECT job_id, end_leg_id, driver_id, from_x, from_y, to_x, to_y, depart_time, arrive_time FROM seg
