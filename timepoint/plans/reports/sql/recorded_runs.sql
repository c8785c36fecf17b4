-- uses: timed_docs
-- The drives between consecutive stops that the stored delays show.
SELECT vehicle_id, observed_at AS started_at, stop_id AS from_stop_id,
       lead(stop_id) OVER slot AS to_stop_id,
       date_diff('second', observed_at, lead(observed_at) OVER slot) AS travel_s,
       lead(delay) OVER slot - delay AS gain
FROM (SELECT vehicle_id, observed_at, stop_id, min(delay) AS delay FROM timed_docs
      WHERE delay < 10000 AND vehicle_id IS NOT NULL AND stop_id IS NOT NULL
        AND observed_at IS NOT NULL
      GROUP BY ALL)
WINDOW slot AS (PARTITION BY vehicle_id ORDER BY observed_at, stop_id)
QUALIFY from_stop_id <> to_stop_id AND travel_s BETWEEN 1 AND 900
