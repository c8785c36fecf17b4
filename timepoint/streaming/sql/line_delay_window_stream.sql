-- uses: delay_records
SELECT line, time_bucket(INTERVAL 5 MINUTE, observed_at) - to_minutes(back) AS window_start,
       count(*) AS records, avg(delay) AS avg_delay, max(delay) AS max_delay
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM delay_records)
WHERE delay < 10000 AND line IS NOT NULL AND observed_at IS NOT NULL
GROUP BY ALL
