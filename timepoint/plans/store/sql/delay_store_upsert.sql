-- uses: timed_docs, delay_records
SELECT store_name, vehicle_id, stop_name, stop_id, line, observed_at, min(delay) AS delay,
       CASE WHEN NOT bool_or(stored) THEN 'inserted'
            WHEN min(delay) < min(delay) FILTER (stored) THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM (SELECT store_name, vehicle_id, stop_name, stop_id, line, observed_at, delay, true AS stored
      FROM timed_docs
      UNION ALL
      SELECT store_name, vehicle_id, stop_name, stop_id, line, observed_at, delay, false
      FROM delay_records)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY store_name, vehicle_id, stop_name, stop_id, line, observed_at
