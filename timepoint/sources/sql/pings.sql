-- Every position message, decoded.
SELECT topic, msg_partition, msg_offset, broker_ts, decode(msg_key) AS vehicle_id,
       body IS NOT NULL AS readable,
       if(json_type(body, '$.VehicleNumber') = 'VARCHAR',
          body ->> '$.VehicleNumber', NULL) AS fleet_no,
       if(regexp_full_match(body ->> '$.Time',
          '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?'),
          try_cast(left(body ->> '$.Time', 19) AS timestamp), NULL) AS ping_ts,
       epoch(ping_ts)::bigint AS ping_epoch,
       if(json_type(body, '$.Lat') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(body ->> '$.Lat' AS double), NULL) AS lat,
       if(json_type(body, '$.Lon') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          try_cast(body ->> '$.Lon' AS double), NULL) AS lon
FROM (SELECT *, try_cast(decode(msg_value) AS json) AS parsed,
             if(json_type(parsed) = 'OBJECT', parsed, NULL) AS body
      FROM ping_messages)
