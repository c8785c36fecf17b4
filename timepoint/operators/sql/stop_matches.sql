-- uses: complete_pings, clocked_timetable
-- Every pair of a complete ping and a timetable row of its slot within the tolerance.
SELECT *, fleet_no IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180
          AND NOT (lat = 0 AND lon = 0) AS is_sound
FROM complete_pings JOIN clocked_timetable USING (vehicle_id)
WHERE abs(lat - stop_lat) < 5e-5 AND abs(lon - stop_lon) < 5e-5
