-- uses: timed_docs
SELECT * FROM timed_docs
WHERE delay < 10000 AND (store_name = 'tram' AND line < 100 OR store_name = 'bus' AND line > 100)
