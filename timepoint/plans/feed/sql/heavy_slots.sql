SELECT decode(msg_key) AS vehicle_id, count(*) AS messages,
       sum(count(*)) OVER ()::bigint AS total_messages
FROM ping_messages
WHERE msg_key IS NOT NULL
GROUP BY msg_key
QUALIFY 100 * messages >= total_messages
