-- uses: stop_matches
WITH marked AS (
  SELECT *, ping_ts - lag(ping_ts)
     OVER (PARTITION BY vehicle_id, fleet_no, stop_id ORDER BY ping_ts)
            > INTERVAL 120 SECOND AS opens
  FROM (SELECT DISTINCT vehicle_id, fleet_no, stop_id, ping_ts FROM stop_matches WHERE is_sound)
), numbered AS (
  SELECT *, count(*) FILTER (opens)
            OVER (PARTITION BY vehicle_id, fleet_no, stop_id ORDER BY ping_ts) AS visit_no
  FROM marked
)
SELECT vehicle_id, fleet_no, stop_id, min(ping_ts) AS arrived_at, max(ping_ts) AS left_at,
       date_diff('second', min(ping_ts), max(ping_ts)) AS dwell_s, count(*) AS sightings
FROM numbered
GROUP BY vehicle_id, fleet_no, stop_id, visit_no
