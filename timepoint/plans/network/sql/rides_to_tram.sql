-- uses: clocked_timetable
WITH RECURSIVE calls AS (
  SELECT DISTINCT vehicle_id, stop_group FROM clocked_timetable
), reach (stop_group, rides, tram_group) USING KEY (stop_group) AS (
  SELECT DISTINCT stop_group, 0, stop_group FROM clocked_timetable WHERE line < 100
  UNION ALL
  SELECT b.stop_group, min(rides) + 1, min(tram_group)
  FROM reach JOIN calls a USING (stop_group) JOIN calls b USING (vehicle_id)
  WHERE b.stop_group NOT IN (SELECT stop_group FROM recurring.reach)
  GROUP BY b.stop_group
)
SELECT * FROM (SELECT DISTINCT stop_group FROM calls) LEFT JOIN reach USING (stop_group)
