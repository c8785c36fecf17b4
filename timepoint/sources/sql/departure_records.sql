-- uses: record_entries
SELECT response_id, record_no, zespol, slupek, linia,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'brygada') AS brygada,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'czas') AS czas
FROM record_entries
WHERE payload_kind = 'departure'
GROUP BY response_id, record_no, zespol, slupek, linia
