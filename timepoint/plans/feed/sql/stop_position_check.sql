-- uses: sound_pings
SELECT stop_id, stop_lat, stop_lon, count(lat) AS nearby_pings,
       quantile_disc(lat, 0.5) AS halt_lat, quantile_disc(lon, 0.5) AS halt_lon,
       nearby_pings >= 5
       AND (abs(halt_lat - stop_lat) >= 5e-5 OR abs(halt_lon - stop_lon) >= 5e-5) AS suspect
FROM (SELECT DISTINCT stop_id, stop_lat, stop_lon, fleet_no, ping_ts, lat, lon
      FROM (SELECT DISTINCT vehicle_id, stop_id, stop_lat, stop_lon FROM timetable) t
      LEFT JOIN sound_pings p
        ON p.vehicle_id = t.vehicle_id AND abs(lat - stop_lat) < 2e-4
        AND abs(lon - stop_lon) < 2e-4)
GROUP BY stop_id, stop_lat, stop_lon
