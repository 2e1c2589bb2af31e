-- Statement of what the query returns, over views jobs, legs and trip_lines (DuckDB dialect).
WITH dwell AS (
    SELECT l.leg_id, l.job_id, j.driver_id, l.leg, l.arrive_time,
           (epoch_us(l.leave_time) - epoch_us(l.arrive_time)) / 1e6 AS dwell_s
    FROM legs l JOIN jobs j ON l.job_id = j.job_id
),
stops AS (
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
),
speeds AS (
    SELECT job_id, end_leg_id, driver_id, depart_time,
           sqrt(pow(to_x - from_x, 2) + pow(to_y - from_y, 2)) AS dist,
           (epoch_us(arrive_time) - epoch_us(depart_time)) / 1e6 AS travel_s,
           CAST(trunc((epoch_us(arrive_time) - epoch_us(depart_time)) / 60000000.0) AS BIGINT) / 60.0 AS hours,
           2 * 6371.0 * asin(least(1.0, sqrt(
               pow(sin((radians(to_x) - radians(from_x)) / 2), 2)
               + cos(radians(from_x)) * cos(radians(to_x)) * pow(sin((radians(to_y) - radians(from_y)) / 2), 2)))) AS km
    FROM seg
),
speed AS (
    SELECT *, CASE WHEN hours = 0 THEN NULL ELSE dist / hours END AS speed FROM speeds
)
, dated AS (SELECT job_id, CAST(start_time AS DATE) AS sdate FROM jobs),
trips AS (SELECT driver_id, CAST(start_time AS DATE) AS sdate, count(*) AS trips FROM jobs GROUP BY 1, 2),
stops_agg AS (
    SELECT d.driver_id, t.sdate, count(*) AS stops, avg(d.dwell_s) AS avg_dwell_s
    FROM dwell d JOIN dated t ON d.job_id = t.job_id GROUP BY 1, 2
),
driving AS (
    SELECT s.driver_id, t.sdate, CAST(sum(s.hours) AS DOUBLE) AS driving_hours
    FROM speed s JOIN dated t ON s.job_id = t.job_id GROUP BY 1, 2
)
SELECT t.driver_id, t.sdate, t.trips, coalesce(a.stops, 0) AS stops, v.driving_hours, a.avg_dwell_s
FROM trips t
LEFT JOIN stops_agg a ON a.driver_id = t.driver_id AND a.sdate = t.sdate
LEFT JOIN driving v ON v.driver_id = t.driver_id AND v.sdate = t.sdate
