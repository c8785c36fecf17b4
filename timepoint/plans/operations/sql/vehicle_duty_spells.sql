-- uses: pings
WITH slots AS (
  SELECT fleet_no, ping_ts, min(vehicle_id) AS vehicle_id FROM pings
  WHERE fleet_no IS NOT NULL AND ping_ts IS NOT NULL AND vehicle_id IS NOT NULL
  GROUP BY ALL
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY fleet_no ORDER BY ping_ts)
            - row_number() OVER (PARTITION BY fleet_no, vehicle_id ORDER BY ping_ts) AS spell_no
  FROM slots
)
SELECT fleet_no, min(ping_ts) AS started_at, max(ping_ts) AS ended_at, vehicle_id,
       count(*) AS sightings,
       lead(vehicle_id) OVER (PARTITION BY fleet_no ORDER BY min(ping_ts)) AS next_vehicle_id
FROM numbered
GROUP BY fleet_no, vehicle_id, spell_no
