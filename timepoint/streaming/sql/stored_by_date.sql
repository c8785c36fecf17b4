-- uses: timed_docs, delay_records
-- What each collection holds per date once all delay messages have joined the documents.
SELECT store_name, observed_at::date AS obs_date, count(*) AS docs,
       count(*) FILTER (streamed) AS streamed_docs, avg(delay) FILTER (delay < 10000) AS avg_delay
FROM (SELECT store_name, observed_at, delay, false AS streamed FROM timed_docs
      UNION ALL SELECT store_name, observed_at, delay, true FROM delay_records)
WHERE store_name IN ('bus', 'tram')
GROUP BY ALL
