-- uses: clocked_timetable
SELECT line, stop_name, stop_lat, stop_lon, stop_time, vehicle_id, stop_id,
       timestamp '2024-02-29' + to_seconds(clock) AS scheduled_at,
       epoch(scheduled_at)::bigint AS scheduled_epoch
FROM clocked_timetable
