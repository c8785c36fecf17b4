-- uses: delay_records
-- A stretch runs from one low reading to the next, and holds an alert if it has a high reading.
WITH readings AS (
  SELECT *, count(*) FILTER (delay <= 120)
     OVER (PARTITION BY vehicle_id ORDER BY observed_at) AS stretch
  FROM (SELECT vehicle_id, observed_at, min(delay) AS delay FROM delay_records
        WHERE delay < 10000 AND vehicle_id IS NOT NULL AND observed_at IS NOT NULL
        GROUP BY ALL)
), stretches AS (
  SELECT vehicle_id, stretch, min(observed_at) FILTER (delay >= 300) AS raised_at,
         lead(min(observed_at)) OVER (PARTITION BY vehicle_id ORDER BY stretch) AS cleared_at
  FROM readings
  GROUP BY vehicle_id, stretch
)
SELECT vehicle_id, raised_at, cleared_at, count(*) AS readings, max(delay) AS peak_delay
FROM readings JOIN stretches USING (vehicle_id, stretch)
WHERE observed_at >= raised_at
GROUP BY ALL
