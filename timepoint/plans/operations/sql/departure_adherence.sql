-- uses: timetable_anchor, stop_matches
SELECT *, date_diff('second', scheduled_at, seen_at) AS signed_delay,
       CASE WHEN seen_at IS NULL THEN 'unseen' WHEN signed_delay < -60 THEN 'early'
            WHEN signed_delay > 180 THEN 'late' ELSE 'on_time' END AS verdict
FROM (SELECT d.vehicle_id, d.stop_id, scheduled_at,
             first(ping_ts ORDER BY abs(ping_epoch - scheduled_epoch), ping_ts) AS seen_at
      FROM timetable_anchor d
      LEFT JOIN (SELECT DISTINCT vehicle_id, stop_id, ping_ts, ping_epoch FROM stop_matches) m
        ON m.vehicle_id = d.vehicle_id AND m.stop_id = d.stop_id
       AND abs(ping_epoch - scheduled_epoch) <= 900
      WHERE scheduled_at IS NOT NULL
      GROUP BY ALL)
