-- uses: complete_pings
WITH per_ping AS (
  SELECT topic, msg_partition, msg_offset, tolerance_microdeg, list_distinct(list(stop_id)) AS stops
  FROM (SELECT *, unnest([25, 50, 100, 200, 400]) AS tolerance_microdeg FROM complete_pings) p
  LEFT JOIN (SELECT DISTINCT vehicle_id, stop_id, stop_lat, stop_lon FROM timetable) t
    ON t.vehicle_id = p.vehicle_id
   AND abs(lat - stop_lat) < tolerance_microdeg / 1e6
   AND abs(lon - stop_lon) < tolerance_microdeg / 1e6
  GROUP BY ALL
)
SELECT topic, tolerance_microdeg, count(*) AS pings,
       count(*) FILTER (len(stops) > 0) AS matched_pings,
       count(*) FILTER (len(stops) > 1) AS ambiguous_pings,
       len(list_distinct(flatten(list(stops)))) AS stops_matched
FROM per_ping
GROUP BY ALL
