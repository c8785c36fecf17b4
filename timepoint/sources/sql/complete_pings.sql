-- uses: pings
SELECT * FROM pings
WHERE vehicle_id IS NOT NULL AND ping_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
