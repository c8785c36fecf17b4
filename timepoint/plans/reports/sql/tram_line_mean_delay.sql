-- uses: reportable_docs
SELECT line, avg(delay) AS avg_delay,
       row_number() OVER (ORDER BY avg(delay) DESC, line)::int AS rank_no
FROM reportable_docs
WHERE store_name = 'tram'
GROUP BY line
