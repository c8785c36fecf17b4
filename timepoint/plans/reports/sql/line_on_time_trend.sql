-- uses: timed_docs
WITH usable AS (
  SELECT line, obs_date, (delay <= 180)::int AS on_time FROM timed_docs
  WHERE delay < 10000 AND line IS NOT NULL AND observed_at IS NOT NULL
)
SELECT line, obs_date, count(*) AS docs, avg(on_time) AS on_time_share,
       (SELECT avg(w.on_time) FROM usable w
        WHERE w.line = u.line AND w.obs_date BETWEEN u.obs_date - 6 AND u.obs_date
       ) AS week_on_time_share
FROM usable u
GROUP BY line, obs_date
