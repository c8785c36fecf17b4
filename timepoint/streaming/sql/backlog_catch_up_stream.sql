WITH numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY floor(epoch(broker_ts) / 43200))::int AS delivery
  FROM ping_messages
)
SELECT run_no, topic, msg_partition, count(*) FILTER (delivery <= run_no) AS stored_rows,
       max(msg_offset) FILTER (delivery <= run_no) AS last_offset,
       count(*) FILTER (delivery > run_no) AS backlog,
       run_no < (SELECT max(delivery) FROM numbered) AS input_left
FROM numbered, (SELECT DISTINCT delivery AS run_no FROM numbered)
GROUP BY run_no, topic, msg_partition
