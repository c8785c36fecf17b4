-- uses: timetable_import, complete_pings
WITH published AS (
  SELECT transport, vehicle_id, stop_name, stop_id, line, ping_ts,
         min(abs(date_diff('second', ping_ts::date + try_cast(stop_time AS interval),
            ping_ts))) AS delay
  FROM complete_pings JOIN timetable_import USING (vehicle_id)
  WHERE topic = transport AND regexp_full_match(stop_time, '\d\d:[0-5]\d:[0-5]\d')
    AND abs(lat - stop_lat) < 5e-5 AND abs(lon - stop_lon) < 5e-5
  GROUP BY transport, vehicle_id, stop_name, stop_id, line, ping_ts
  QUALIFY ping_ts <= max(ping_ts) OVER (PARTITION BY transport) - INTERVAL 60 SECOND
)
SELECT transport AS store_name, hour_of_day, avg(delay) AS avg_delay, count(*) AS minima
FROM (SELECT transport, vehicle_id, stop_name, stop_id, line, hour(ping_ts)::int AS hour_of_day,
             min(delay) AS delay
      FROM published WHERE delay < 10000 AND line <> 100 GROUP BY ALL)
GROUP BY ALL
