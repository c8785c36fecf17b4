-- uses: complete_pings
SELECT * FROM complete_pings
WHERE fleet_no IS NOT NULL AND abs(lat) <= 90 AND abs(lon) <= 180 AND NOT (lat = 0 AND lon = 0)
