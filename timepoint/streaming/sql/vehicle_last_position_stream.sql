-- uses: sound_pings
SELECT fleet_no, ping_ts, vehicle_id, lat, lon
FROM sound_pings
WHERE ping_ts <= broker_ts + INTERVAL 60 SECOND
QUALIFY row_number() OVER (
  PARTITION BY fleet_no
  ORDER BY ping_ts DESC, broker_ts DESC, topic DESC, msg_partition DESC, msg_offset DESC) = 1
