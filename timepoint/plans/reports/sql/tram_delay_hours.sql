-- uses: reportable_docs
SELECT doc_id, delay, observed_at, hour_of_day FROM reportable_docs WHERE store_name = 'tram'
