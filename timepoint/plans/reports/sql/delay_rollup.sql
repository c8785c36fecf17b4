-- uses: timed_docs
SELECT (3 - grouping(store_name) - grouping(line) - grouping(hour_of_day))::int AS detail,
       store_name, line, hour_of_day, count(*) AS docs, count(DISTINCT stop_id) AS stops,
       avg(delay) AS avg_delay, max(delay) AS max_delay
FROM timed_docs
WHERE delay < 10000 AND line IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ROLLUP (store_name, line, hour_of_day)
HAVING count(*) > 0
