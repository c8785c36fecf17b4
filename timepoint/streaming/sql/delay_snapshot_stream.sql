-- uses: ping_stop_delays
SELECT * FROM ping_stop_delays
