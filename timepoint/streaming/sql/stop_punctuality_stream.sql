-- uses: delay_records
SELECT topic, stop_name, count(*) AS minima, avg(delay) AS avg_delay
FROM (SELECT topic, vehicle_id, stop_name, stop_id, line, min(delay) AS delay
      FROM delay_records
      WHERE delay < 10000
      AND (topic = 'tramDelay' AND line < 100 OR topic = 'busDelay' AND line > 100)
      GROUP BY ALL)
GROUP BY ALL
