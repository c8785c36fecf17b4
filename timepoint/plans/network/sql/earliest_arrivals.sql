-- uses: group_hops
-- 26100 and 28800 seconds are 07:15 and 08:00.
WITH RECURSIVE reach AS (
  SELECT DISTINCT source AS origin_group, source AS reached_group, 26100::bigint AS clock
  FROM group_hops
  UNION
  SELECT origin_group, target, arrives
  FROM reach JOIN group_hops ON source = reached_group AND leaves >= clock AND arrives <= 28800
)
SELECT origin_group, reached_group, min(clock) - 26100 AS travel_s
FROM reach
WHERE origin_group <> reached_group
GROUP BY ALL
