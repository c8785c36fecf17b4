-- uses: timed_docs
SELECT *, quantile_disc(abs(delay - median_delay), 0.5)
       OVER (PARTITION BY line, hour_of_day) AS spread
FROM (SELECT doc_id, line, hour_of_day, delay,
             quantile_disc(delay, 0.5) OVER (PARTITION BY line, hour_of_day) AS median_delay
      FROM timed_docs
      WHERE line IS NOT NULL AND delay IS NOT NULL AND observed_at IS NOT NULL)
QUALIFY count(*) OVER (PARTITION BY line, hour_of_day) >= 10
    AND delay - median_delay > greatest(5 * spread, 120)
