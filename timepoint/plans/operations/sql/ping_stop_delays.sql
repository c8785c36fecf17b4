-- uses: stop_matches
SELECT vehicle_id, stop_name, stop_id, line, ping_ts,
       min(abs(date_diff('second', ping_ts::date + to_seconds(clock), ping_ts))) AS delay
FROM stop_matches
WHERE clock IS NOT NULL AND topic = transport
GROUP BY ALL
