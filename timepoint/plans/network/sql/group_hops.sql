-- uses: clocked_timetable
-- Every scheduled hop between two stop groups.
SELECT stop_group AS source, clock AS leaves, lead(stop_group) OVER slot AS target,
       lead(clock) OVER slot AS arrives
FROM (SELECT DISTINCT vehicle_id, clock, stop_group FROM clocked_timetable WHERE clock IS NOT NULL)
WINDOW slot AS (PARTITION BY vehicle_id ORDER BY clock, stop_group)
QUALIFY source <> target AND arrives - leaves BETWEEN 1 AND 900
