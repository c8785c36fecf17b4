SELECT topic, broker_ts::date AS broker_date, msg_partition, count(*) AS messages,
       min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       coalesce(sum(octet_length(msg_value)), 0)::bigint AS value_bytes
FROM ping_messages
GROUP BY ALL
