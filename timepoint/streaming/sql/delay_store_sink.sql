-- uses: delay_records
SELECT store_name, msg_partition, msg_offset, vehicle_id, stop_name, stop_id, line, ts_text, delay
FROM delay_records
WHERE store_name IS NOT NULL
