-- uses: stop_lines_outer, departure_records
SELECT zespol, slupek, nazwa_zespolu, szer_geo, dlug_geo, kierunek, linia, brygada, czas,
       has_stop IS TRUE AS has_stop, has_line IS TRUE AS has_line,
       record_no IS NOT NULL AS has_departure
FROM stop_lines_outer FULL JOIN departure_records USING (zespol, slupek, linia)
