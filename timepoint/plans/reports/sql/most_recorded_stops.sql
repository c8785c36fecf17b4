SELECT stop_name, count(*) AS docs,
       row_number() OVER (ORDER BY count(*) DESC, stop_name NULLS FIRST)::int AS rank_no
FROM delay_docs
GROUP BY stop_name
QUALIFY rank_no <= 5
