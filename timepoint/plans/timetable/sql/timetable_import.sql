-- uses: stop_records, line_records, departure_records
SELECT try_cast(linia AS bigint) AS line, nazwa_zespolu AS stop_name,
       try_cast(szer_geo AS double) AS stop_lat, try_cast(dlug_geo AS double) AS stop_lon,
       czas AS stop_time, linia || '/' || brygada AS vehicle_id, zespol || '/' || slupek AS stop_id,
       if(line >= 100, 'bus', 'tram') AS transport
FROM stop_records
JOIN line_records USING (zespol, slupek)
JOIN departure_records USING (zespol, slupek, linia)
WHERE regexp_full_match(linia, '\d{1,18}')
  AND regexp_full_match(szer_geo, '-?\d+(\.\d+)?') AND regexp_full_match(dlug_geo, '-?\d+(\.\d+)?')
  AND nazwa_zespolu IS NOT NULL AND brygada IS NOT NULL AND czas IS NOT NULL
