-- Patching an empty object leaves the null members out.
SELECT doc_id, store_name || 'Delay' AS topic, vehicle_id AS msg_key,
       json_merge_patch('{}', json_object(
         'vVehicleID', vehicle_id, 'busStopName', stop_name, 'busStopID', stop_id, 'line', line,
         'timestamp', ts_text, 'delay', delay))::varchar AS msg_value
FROM delay_docs
