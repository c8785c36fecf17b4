-- uses: record_entries
SELECT response_id, record_no, zespol, slupek,
       last(field_value ORDER BY entry_no) FILTER (field_key = 'linia') AS linia
FROM record_entries
WHERE payload_kind = 'line'
GROUP BY response_id, record_no, zespol, slupek
