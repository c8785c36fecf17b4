-- uses: stop_matches, clocked_timetable
WITH moment AS (
  SELECT date_trunc('second', max(broker_ts)::timestamp) AS now FROM ping_messages
), signed AS (
  SELECT vehicle_id, ping_ts,
         date_diff('second', service_date + to_seconds(clock), ping_ts) AS delay
  FROM (SELECT *, unnest([ping_ts::date, ping_ts::date - 1]) AS service_date FROM stop_matches),
       moment
  WHERE ping_ts <= broker_ts AND ping_ts >= now - to_seconds(1800) AND abs(delay) < 10000
), live AS (
  SELECT vehicle_id, first(delay ORDER BY ping_ts DESC, abs(delay), delay DESC) AS live_delay
  FROM signed
  GROUP BY vehicle_id
), departures AS (
  SELECT DISTINCT line, vehicle_id, stop_id, now,
         now::date + day::int + to_seconds(clock) AS scheduled_at
  FROM clocked_timetable, moment, range(-6, 3) days(day)
)
SELECT stop_id,
       row_number() OVER (PARTITION BY stop_id
                          ORDER BY expected_at, scheduled_at, vehicle_id, line)::int AS board_no,
       line, vehicle_id, scheduled_at, live_delay, expected_at
FROM (SELECT *, scheduled_at + to_seconds(coalesce(live_delay, 0)) AS expected_at
      FROM departures LEFT JOIN live USING (vehicle_id))
WHERE date_diff('second', now, expected_at) BETWEEN 1 AND 3600
QUALIFY board_no <= 3
