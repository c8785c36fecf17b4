-- uses: clocked_timetable
SELECT line, stop_id, count(*) AS departures, min(stop_time) AS first_time,
       max(stop_time) AS last_time, min(gap) AS min_gap_s, quantile_disc(gap, 0.5) AS median_gap_s,
       max(gap) AS max_gap_s
FROM (SELECT *, clock - lag(clock) OVER (PARTITION BY line, stop_id ORDER BY clock) AS gap
      FROM (SELECT DISTINCT line, stop_id, stop_time, clock FROM clocked_timetable
            WHERE clock IS NOT NULL))
GROUP BY ALL
