-- uses: record_entries
SELECT payload_kind, response_id, r.record_no, field_key,
       last(field_value ORDER BY e.record_no, entry_no) AS field_value,
       max(e.record_no) < r.record_no AS inherited
FROM (SELECT DISTINCT payload_kind, response_id, record_no FROM record_entries) r
JOIN record_entries e USING (payload_kind, response_id)
WHERE e.record_no <= r.record_no AND field_key IS NOT NULL
GROUP BY payload_kind, response_id, r.record_no, field_key
