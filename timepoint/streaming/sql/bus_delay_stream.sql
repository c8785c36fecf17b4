-- uses: ping_stop_delays
SELECT * FROM ping_stop_delays
WHERE line >= 100
QUALIFY ping_ts <= max(ping_ts) OVER () - INTERVAL 60 SECOND
