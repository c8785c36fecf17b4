-- uses: reportable_docs
SELECT avg(delay) AS avg_delay
FROM (SELECT min(delay) AS delay FROM reportable_docs WHERE store_name = 'tram' GROUP BY ts_text)
HAVING count(*) > 0
