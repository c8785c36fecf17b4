-- uses: sound_pings
WITH nearest AS (
  SELECT topic, msg_partition, msg_offset, stop_id,
         2 * 6378137 * asin(sqrt(least(1,
           sin(radians(lat - stop_lat) / 2) ** 2
           + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(lon - stop_lon) / 2) ** 2
         ))) AS distance_m
  FROM sound_pings
  JOIN (SELECT DISTINCT stop_id, stop_lat, stop_lon FROM timetable
        WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180)
    ON lat BETWEEN stop_lat - 0.001 AND stop_lat + 0.001
  WHERE distance_m <= 100
  QUALIFY row_number() OVER (PARTITION BY topic, msg_partition, msg_offset
                             ORDER BY distance_m, stop_id) = 1
)
SELECT topic, msg_partition, msg_offset, stop_id, distance_m
FROM sound_pings LEFT JOIN nearest USING (topic, msg_partition, msg_offset)
