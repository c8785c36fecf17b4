-- uses: pings
SELECT topic, allowance_s, count(*) AS pings,
       count(*) FILTER (lateness >= allowance_s) AS late_pings
FROM (SELECT *, unnest([30, 60, 120, 300, 900]) AS allowance_s
      FROM (SELECT topic, max(ping_epoch)
         OVER (PARTITION BY topic, msg_partition ORDER BY msg_offset)
                          - ping_epoch AS lateness
            FROM pings WHERE ping_ts <= broker_ts))
GROUP BY ALL
