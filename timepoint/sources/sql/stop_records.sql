-- uses: record_entries
SELECT response_id, record_no,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'zespol') AS zespol,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'slupek') AS slupek,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'nazwa_zespolu') AS nazwa_zespolu,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'szer_geo') AS szer_geo,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'dlug_geo') AS dlug_geo,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'kierunek') AS kierunek,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'obowiazuje_od') AS obowiazuje_od
FROM record_entries
WHERE payload_kind = 'stop'
GROUP BY response_id, record_no
