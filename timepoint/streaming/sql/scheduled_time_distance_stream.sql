-- uses: pings, clocked_timetable
SELECT p.vehicle_id, ping_ts, lat, lon, line, stop_id, stop_name,
       if(lat + lon IS NULL, NULL, 2 * 6378137 * asin(sqrt(least(1,
         sin(radians(lat - stop_lat) / 2) ** 2
         + cos(radians(lat)) * cos(radians(stop_lat)) * sin(radians(lon - stop_lon) / 2) ** 2
       )))) AS distance_m
FROM pings p
JOIN clocked_timetable t
  ON t.vehicle_id = p.vehicle_id AND topic = transport
 AND clock = date_diff('second', ping_ts::date, ping_ts)
