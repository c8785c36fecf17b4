-- uses: clocked_timetable, stop_visits
WITH hops AS (
  SELECT lag(stop_id) OVER slot AS from_stop_id, stop_id AS to_stop_id,
         clock - lag(clock) OVER slot AS took
  FROM (SELECT DISTINCT line, vehicle_id, clock, stop_id FROM clocked_timetable)
  WINDOW slot AS (PARTITION BY line, vehicle_id ORDER BY clock, stop_id)
  QUALIFY from_stop_id <> to_stop_id AND took BETWEEN 1 AND 900
), drives AS (
  SELECT lag(stop_id) OVER duty AS from_stop_id, stop_id AS to_stop_id,
         date_diff('second', lag(left_at) OVER duty, left_at) AS took
  FROM stop_visits
  WINDOW duty AS (PARTITION BY vehicle_id, fleet_no ORDER BY left_at, stop_id)
  QUALIFY took BETWEEN 1 AND 900
)
SELECT from_stop_id, to_stop_id, planned_s, quantile_disc(took, 0.5) AS real_s, count(took) AS runs,
       count(*) FILTER (took > planned_s + 30) AS slow_runs,
       count(*) FILTER (took < planned_s - 30) AS fast_runs,
       CASE WHEN runs < 10 THEN 'unknown' WHEN slow_runs > runs / 2 THEN 'tight'
            WHEN fast_runs > runs / 2 THEN 'slack' ELSE 'fair' END AS verdict
FROM (SELECT from_stop_id, to_stop_id, quantile_disc(took, 0.5) AS planned_s FROM hops GROUP BY ALL)
LEFT JOIN drives USING (from_stop_id, to_stop_id)
GROUP BY from_stop_id, to_stop_id, planned_s
