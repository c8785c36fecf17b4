-- uses: timetable_anchor, sound_pings
SELECT d.vehicle_id, stop_id, scheduled_at, ping_ts,
       if(ping_ts IS NULL, NULL, 2 * 6378137 * asin(sqrt(least(1,
         sin(radians(lat - stop_lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(lon - stop_lon) / 2) ** 2
       )))) AS distance_m
FROM timetable_anchor d
LEFT JOIN sound_pings p
  ON p.vehicle_id = d.vehicle_id AND ping_epoch BETWEEN scheduled_epoch - 120 AND scheduled_epoch
WHERE scheduled_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY d.vehicle_id, stop_id, scheduled_at
                           ORDER BY ping_ts DESC, distance_m) = 1
