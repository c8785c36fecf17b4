-- uses: pings
SELECT topic, broker_ts::date AS broker_date,
       CASE
         WHEN NOT readable THEN 'unreadable'
         WHEN coalesce(vehicle_id, '') = '' THEN 'no_key'
         WHEN ping_ts IS NULL THEN 'no_time'
         WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
         WHEN abs(lat) > 90 OR abs(lon) > 180 OR lat = 0 AND lon = 0 THEN 'bad_position'
         WHEN ping_ts > broker_ts + INTERVAL 60 SECOND THEN 'future'
         WHEN ping_ts < broker_ts - INTERVAL 24 HOUR THEN 'stale'
         ELSE 'ok'
       END AS verdict,
       count(*) AS messages
FROM pings
GROUP BY ALL
