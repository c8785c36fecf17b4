-- uses: complete_pings
SELECT DISTINCT topic, vehicle_id, fleet_no, ping_ts, lat, lon FROM complete_pings
