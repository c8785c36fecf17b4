-- uses: stop_records
SELECT * EXCLUDE (obowiazuje_od) FROM stop_records
