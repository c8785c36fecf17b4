-- uses: clocked_timetable
SELECT transport, count(*) AS row_count, count(*) - count(clock) AS bad_clocks,
       count(DISTINCT line) AS lines, count(DISTINCT vehicle_id) AS slots,
       count(DISTINCT stop_id) AS stops
FROM clocked_timetable
GROUP BY ALL
