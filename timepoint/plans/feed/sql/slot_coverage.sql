-- uses: complete_pings, stop_matches
SELECT *, CASE WHEN pings = 0 THEN 'silent' WHEN departures = 0 THEN 'unscheduled'
               WHEN matched_pings = 0 THEN 'never_at_stop' ELSE 'measured' END AS verdict
FROM (
  SELECT vehicle_id,
         (SELECT count(DISTINCT (stop_id, stop_time)) FROM timetable
          WHERE vehicle_id = s.vehicle_id) AS departures,
         (SELECT count(*) FROM complete_pings WHERE vehicle_id = s.vehicle_id) AS pings,
         (SELECT count(DISTINCT (topic, msg_partition, msg_offset)) FROM stop_matches
          WHERE vehicle_id = s.vehicle_id) AS matched_pings,
         (SELECT count(DISTINCT fleet_no) FROM complete_pings
          WHERE vehicle_id = s.vehicle_id) AS vehicles
  FROM (SELECT vehicle_id FROM timetable UNION SELECT vehicle_id FROM complete_pings) s
)
