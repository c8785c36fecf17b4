-- uses: stop_list_ingest
SELECT * FROM stop_list_ingest WHERE nazwa_zespolu = 'Velmórka'
