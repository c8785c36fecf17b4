-- uses: timed_docs, stop_positions
SELECT floor(stop_lat * 100)::bigint AS cell_y,
       floor(stop_lon * 100)::bigint AS cell_x, hour_of_day,
       count(*) AS docs, count(DISTINCT stop_id) AS stops, avg(delay) AS avg_delay
FROM timed_docs JOIN stop_positions USING (stop_id)
WHERE delay < 10000 AND observed_at IS NOT NULL
GROUP BY ALL
