-- uses: reportable_docs
SELECT ts_text, avg(delay) AS avg_delay FROM reportable_docs WHERE store_name = 'tram' GROUP BY ALL
