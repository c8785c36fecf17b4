-- uses: stop_records, line_records
SELECT zespol, slupek, nazwa_zespolu, szer_geo, dlug_geo, kierunek, linia,
       s.record_no IS NOT NULL AS has_stop, l.record_no IS NOT NULL AS has_line
FROM stop_records s FULL JOIN line_records l USING (zespol, slupek)
