-- uses: delay_records
WITH calls AS (
  SELECT DISTINCT topic, vehicle_id, stop_id, split_part(stop_id, '/', 1) AS stop_group, observed_at
  FROM delay_records
  WHERE vehicle_id IS NOT NULL AND stop_id IS NOT NULL AND observed_at IS NOT NULL
)
SELECT t.vehicle_id AS tram_vehicle_id, t.stop_id AS tram_stop_id, t.observed_at AS tram_at,
       b.vehicle_id AS bus_vehicle_id, b.stop_id AS bus_stop_id,
       date_diff('second', t.observed_at, b.observed_at) AS wait_s
FROM (FROM calls WHERE topic = 'tramDelay') t
LEFT JOIN (FROM calls WHERE topic = 'busDelay') b
  ON b.stop_group = t.stop_group
 AND b.observed_at BETWEEN t.observed_at AND t.observed_at + INTERVAL 600 SECOND
QUALIFY row_number() OVER (PARTITION BY t.vehicle_id, t.stop_id, t.observed_at
                           ORDER BY b.observed_at, b.vehicle_id, b.stop_id) = 1
