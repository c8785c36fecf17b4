-- uses: sound_pings, clocked_timetable
WITH timed AS (
  SELECT *, max(CASE WHEN opens THEN ping_ts END)
            OVER (PARTITION BY vehicle_id, fleet_no ORDER BY ping_ts) AS started_at
  FROM (SELECT *, coalesce(ping_epoch - lag(ping_epoch)
                           OVER (PARTITION BY vehicle_id, fleet_no ORDER BY ping_ts) > 1800,
                           true) AS opens
        FROM sound_pings)
), seen AS (
  SELECT DISTINCT vehicle_id, fleet_no, started_at, stop_group
  FROM timed JOIN (SELECT DISTINCT stop_group, stop_lat, stop_lon FROM clocked_timetable)
    ON lat BETWEEN stop_lat - 0.0001 AND stop_lat + 0.0001
  WHERE abs(lat - stop_lat) < 0.00005::double AND abs(lon - stop_lon) < 0.00005::double
), outings AS (
  SELECT vehicle_id, fleet_no, started_at, count(stop_group) AS groups_seen
  FROM (SELECT DISTINCT vehicle_id, fleet_no, started_at FROM timed)
  LEFT JOIN seen USING (vehicle_id, fleet_no, started_at)
  GROUP BY ALL
), candidates AS (
  SELECT *, count(*) OVER (PARTITION BY line, slot) AS size
  FROM (SELECT DISTINCT line, vehicle_id AS slot, stop_group FROM clocked_timetable)
), scores AS (
  SELECT vehicle_id, fleet_no, started_at, line, slot = vehicle_id AS is_own,
         count(*) / (any_value(groups_seen + size) - count(*)) AS score
  FROM seen JOIN candidates USING (stop_group) JOIN outings USING (vehicle_id, fleet_no, started_at)
  GROUP BY vehicle_id, fleet_no, started_at, line, slot
)
SELECT vehicle_id, fleet_no, started_at, groups_seen, coalesce(max(score), 0) AS best_score,
       coalesce(max(score) FILTER (is_own), 0) AS own_score,
       first(line ORDER BY score DESC, is_own DESC, line) FILTER (score >= 0.5) AS likely_line
FROM outings LEFT JOIN scores USING (vehicle_id, fleet_no, started_at)
GROUP BY ALL
