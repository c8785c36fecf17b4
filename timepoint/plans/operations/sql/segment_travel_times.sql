-- uses: stop_matches
SELECT from_stop_id, to_stop_id, hour_of_day, count(*) AS runs, avg(gap) AS avg_travel_s,
       quantile_disc(gap, 0.5) AS median_travel_s
FROM (SELECT stop_id AS from_stop_id, lead(stop_id) OVER duty AS to_stop_id,
             hour(ping_ts)::int AS hour_of_day,
             date_diff('second', ping_ts, lead(ping_ts) OVER duty) AS gap
      FROM (SELECT DISTINCT vehicle_id, fleet_no, ping_ts, stop_id FROM stop_matches WHERE is_sound)
      WINDOW duty AS (PARTITION BY vehicle_id, fleet_no ORDER BY ping_ts, stop_id))
WHERE from_stop_id <> to_stop_id AND gap BETWEEN 1 AND 900
GROUP BY ALL
