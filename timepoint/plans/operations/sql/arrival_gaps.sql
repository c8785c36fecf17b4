-- uses: stop_matches
-- The seconds between consecutive arrivals of a line at a stop.
WITH seen AS (
  SELECT DISTINCT line, stop_id, vehicle_id, ping_epoch FROM stop_matches
)
SELECT line, stop_id,
       ping_epoch - lag(ping_epoch) OVER (PARTITION BY line, stop_id ORDER BY ping_epoch) AS gap
FROM seen s
WHERE NOT EXISTS (FROM seen e
                  WHERE e.line = s.line AND e.stop_id = s.stop_id AND e.vehicle_id = s.vehicle_id
                    AND s.ping_epoch - e.ping_epoch BETWEEN 1 AND 120)
QUALIFY gap <= 3600
