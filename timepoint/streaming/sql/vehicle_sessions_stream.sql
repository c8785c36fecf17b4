-- uses: pings
WITH marked AS (
  SELECT fleet_no, ping_ts,
         ping_epoch - lag(ping_epoch) OVER (PARTITION BY fleet_no ORDER BY ping_ts) > 300 AS opens
  FROM pings
  WHERE fleet_no IS NOT NULL AND ping_ts IS NOT NULL
)
SELECT fleet_no, min(ping_ts) AS started_at, max(ping_ts) AS ended_at, count(*) AS pings
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY fleet_no ORDER BY ping_ts) AS session_no
      FROM marked)
GROUP BY fleet_no, session_no
