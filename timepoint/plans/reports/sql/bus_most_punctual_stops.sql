-- uses: reportable_docs
SELECT stop_name, avg(delay) AS avg_delay,
       row_number() OVER (ORDER BY avg(delay), stop_name NULLS FIRST)::int AS rank_no
FROM (SELECT vehicle_id, stop_name, stop_id, line, min(delay) AS delay
      FROM reportable_docs WHERE store_name = 'bus' GROUP BY ALL)
GROUP BY stop_name
QUALIFY rank_no <= 10
