-- uses: pings
SELECT topic, msg_partition, msg_offset, vehicle_id, lat, lon, ping_ts, ping_epoch FROM pings
