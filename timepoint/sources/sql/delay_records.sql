-- Every readable delay message, decoded.
SELECT topic, msg_partition, msg_offset,
       CASE topic WHEN 'busDelay' THEN 'bus' WHEN 'tramDelay' THEN 'tram' END AS store_name,
       if(json_type(body, '$.vVehicleID') = 'VARCHAR', body ->> '$.vVehicleID', NULL) AS vehicle_id,
       if(json_type(body, '$.busStopName') = 'VARCHAR',
          body ->> '$.busStopName', NULL) AS stop_name,
       if(json_type(body, '$.busStopID') = 'VARCHAR', body ->> '$.busStopID', NULL) AS stop_id,
       if(json_type(body, '$.line') LIKE '%BIGINT',
          try_cast(body ->> '$.line' AS bigint), NULL) AS line,
       if(json_type(body, '$.timestamp') = 'VARCHAR', body ->> '$.timestamp', NULL) AS ts_text,
       if(json_type(body, '$.delay') LIKE '%BIGINT',
          try_cast(body ->> '$.delay' AS bigint), NULL) AS delay,
       if(regexp_full_match(ts_text,
          '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'),
          try_cast(regexp_replace(ts_text, '\.\d+', '') AS timestamptz) AT TIME ZONE 'UTC',
             NULL) AS observed_at
FROM (SELECT *, try_cast(decode(msg_value) AS json) AS body FROM delay_messages)
WHERE json_type(body) = 'OBJECT'
