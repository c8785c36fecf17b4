-- uses: responses
-- The entries of all records. Each record gets one more without a key, so that empty ones show.
SELECT * EXCLUDE (entry), entry ->> '$.key' AS field_key, entry ->> '$.value' AS field_value
FROM (SELECT * EXCLUDE (record, entries), unnest(entries) AS entry,
             generate_subscripts(entries, 1) AS entry_no
      FROM (SELECT *, list_append(json_extract(record, '$.values[*]'), NULL) AS entries
            FROM (SELECT payload_kind, response_id, zespol, slupek, linia, unnest(result) AS record,
                         generate_subscripts(result, 1)::int AS record_no
                  FROM responses)))
