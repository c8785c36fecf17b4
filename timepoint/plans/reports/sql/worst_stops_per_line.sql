-- uses: timed_docs
SELECT line, row_number()
       OVER (PARTITION BY line ORDER BY avg(delay) DESC, stop_id)::int AS rank_no,
       stop_id, count(*) AS minima, avg(delay) AS avg_delay
FROM (SELECT line, stop_id, vehicle_id, obs_date, hour_of_day, min(delay) AS delay
      FROM timed_docs
      WHERE delay < 10000 AND line IS NOT NULL AND stop_id IS NOT NULL
        AND vehicle_id IS NOT NULL AND observed_at IS NOT NULL
      GROUP BY ALL)
GROUP BY line, stop_id
QUALIFY rank_no <= 3
