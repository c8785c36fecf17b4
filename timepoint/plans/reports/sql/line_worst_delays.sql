SELECT doc_id, vehicle_id, stop_name, stop_id, line, delay,
       row_number() OVER (ORDER BY delay DESC NULLS LAST, doc_id)::int AS rank_no
FROM delay_docs
WHERE store_name = 'tram' AND line = 33
QUALIFY rank_no <= 10
