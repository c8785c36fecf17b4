-- uses: clocked_timetable
SELECT line, from_stop_id, to_stop_id, count(*) AS hops, min(gap) AS min_planned_s,
       avg(gap) AS avg_planned_s
FROM (SELECT line, stop_id AS from_stop_id, lead(stop_id) OVER slot AS to_stop_id,
             lead(clock) OVER slot - clock AS gap
      FROM (SELECT DISTINCT line, vehicle_id, clock, stop_id FROM clocked_timetable
            WHERE clock IS NOT NULL)
      WINDOW slot AS (PARTITION BY line, vehicle_id ORDER BY clock, stop_id))
WHERE from_stop_id <> to_stop_id AND gap BETWEEN 1 AND 900
GROUP BY ALL
