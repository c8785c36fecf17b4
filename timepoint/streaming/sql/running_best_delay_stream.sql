-- uses: ping_stop_delays
SELECT vehicle_id, stop_name, stop_id, line, min(delay) AS delay
FROM ping_stop_delays
WHERE line < 100
GROUP BY ALL
