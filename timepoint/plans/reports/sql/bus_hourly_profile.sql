-- uses: reportable_docs
SELECT hour_of_day, avg(delay) AS avg_delay
FROM (SELECT vehicle_id, stop_name, stop_id, line, hour_of_day, min(delay) AS delay
      FROM reportable_docs WHERE store_name = 'bus' GROUP BY ALL)
GROUP BY ALL
