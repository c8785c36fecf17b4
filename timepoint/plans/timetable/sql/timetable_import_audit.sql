-- uses: stop_line_departures_outer
SELECT CASE
         WHEN NOT has_stop AND NOT has_line THEN 'departure_without_line'
         WHEN NOT has_stop THEN 'line_without_stop'
         WHEN NOT has_line THEN 'stop_without_lines'
         WHEN NOT has_departure THEN 'line_without_departures'
         WHEN NOT regexp_full_match(linia, '\d{1,18}') THEN 'bad_line'
         WHEN (regexp_full_match(szer_geo, '-?\d+(\.\d+)?')
               AND regexp_full_match(dlug_geo, '-?\d+(\.\d+)?')) IS NOT TRUE THEN 'bad_position'
         WHEN nazwa_zespolu IS NULL OR brygada IS NULL OR czas IS NULL THEN 'missing_field'
         WHEN NOT regexp_full_match(czas, '\d\d:[0-5]\d:[0-5]\d') THEN 'kept_bad_clock'
         ELSE 'kept'
       END AS outcome,
       count(*) AS row_count
FROM stop_line_departures_outer
GROUP BY ALL
