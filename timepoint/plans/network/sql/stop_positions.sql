-- One possible position per stop, with the lines that call there.
SELECT stop_id, first(stop_lat ORDER BY stop_lat, stop_lon) AS stop_lat,
       first(stop_lon ORDER BY stop_lat, stop_lon) AS stop_lon, list(DISTINCT line) AS lines
FROM timetable
WHERE abs(stop_lat) <= 90 AND abs(stop_lon) <= 180
GROUP BY stop_id
