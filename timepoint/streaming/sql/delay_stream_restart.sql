-- uses: stop_matches
SELECT vehicle_id, stop_name, stop_id, line, ping_ts,
       min(abs(date_diff('second', ping_ts::date + to_seconds(clock), ping_ts))) AS delay,
       if(ping_epoch <= first_mark, 1, 2) AS run_no
FROM (SELECT *, broker_ts < timestamptz '2024-02-29 16:00:00Z' AS in_first_run,
             max(ping_epoch) FILTER (in_first_run) OVER () - 60 AS first_mark,
             max(ping_epoch) OVER () - 60 AS last_mark
      FROM stop_matches
      WHERE topic = 'tram' AND line < 100 AND clock IS NOT NULL)
WHERE (in_first_run OR first_mark IS NULL OR ping_epoch > first_mark) AND ping_epoch <= last_mark
GROUP BY ALL
