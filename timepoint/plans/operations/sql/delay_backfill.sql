-- uses: stop_matches
SELECT vehicle_id, stop_name, stop_id, line, ping_ts, service_date,
       service_date + to_seconds(clock) AS scheduled_at,
       date_diff('second', scheduled_at, ping_ts) AS signed_delay
FROM (SELECT *, unnest([ping_ts::date, ping_ts::date - 1]) AS service_date FROM stop_matches)
WHERE clock IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id, stop_name, stop_id, line, ping_ts
                           ORDER BY abs(signed_delay), scheduled_at, service_date) = 1
