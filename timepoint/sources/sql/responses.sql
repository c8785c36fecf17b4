-- All landed responses; result is null for a failed one.
SELECT * EXCLUDE (body),
       if(json_type(try_cast(body AS json), '$.result') = 'ARRAY',
          json_extract(try_cast(body AS json), '$.result[*]'), NULL) AS result
FROM (SELECT 'stop' AS payload_kind, * FROM stop_payloads
      UNION ALL BY NAME SELECT 'line' AS payload_kind, * FROM line_payloads
      UNION ALL BY NAME SELECT 'departure' AS payload_kind, * FROM departure_payloads)
