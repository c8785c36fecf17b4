-- uses: stop_records, line_records, departure_records
SELECT * FROM departure_records
SEMI JOIN (FROM line_records SEMI JOIN stop_records USING (zespol, slupek))
USING (zespol, slupek, linia)
