-- uses: vehicle_steps
WITH RECURSIVE dense AS (
  SELECT floor(lat * 2000)::bigint AS y, floor(lon * 2000)::bigint AS x, count(*) AS standing
  FROM vehicle_steps
  ANTI JOIN timetable ON floor(lat * 2000) = floor(stop_lat * 2000)
                     AND floor(lon * 2000) = floor(stop_lon * 2000)
  WHERE gap <= 60 AND abs(lat - last_lat) < 1e-4 AND abs(lon - last_lon) < 1e-4
  GROUP BY ALL
  HAVING count(*) >= 5
), reach AS (
  SELECT y AS cell_y, x AS cell_x, standing, y, x, standing AS other_standing FROM dense
  UNION
  SELECT cell_y, cell_x, r.standing, d.y, d.x, d.standing
  FROM reach r JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1
)
SELECT cell_y, cell_x, standing, min(y) AS hotspot_y, first(x ORDER BY y, x) AS hotspot_x,
       sum(other_standing)::bigint AS hotspot_standing
FROM reach
GROUP BY ALL
