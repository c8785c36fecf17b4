-- uses: stop_positions
SELECT a.stop_id AS stop_a, b.stop_id AS stop_b,
       2 * 6378137 * asin(sqrt(least(1,
         sin(radians(b.stop_lat - a.stop_lat) / 2) ** 2
         + cos(radians(a.stop_lat)) * cos(radians(b.stop_lat))
           * sin(radians(b.stop_lon - a.stop_lon) / 2) ** 2))) AS distance_m,
       len(list_intersect(a.lines, b.lines)) AS shared_lines
FROM stop_positions a
JOIN stop_positions b ON b.stop_lat BETWEEN a.stop_lat - 0.003 AND a.stop_lat + 0.003
WHERE stop_a < stop_b AND distance_m <= 300
