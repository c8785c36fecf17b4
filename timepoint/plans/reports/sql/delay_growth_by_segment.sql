-- uses: recorded_runs
SELECT from_stop_id, to_stop_id, count(*) AS runs, sum(gain)::bigint AS total_gain,
       count(*) FILTER (gain > 60) AS worsened
FROM recorded_runs
GROUP BY ALL
