-- uses: arrival_gaps
SELECT line, stop_id, count(*) AS headways, avg(gap) AS avg_headway_s, max(gap) AS max_headway_s,
       count(*) FILTER (gap < 120) AS bunched
FROM arrival_gaps
GROUP BY ALL
