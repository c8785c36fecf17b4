-- uses: vehicle_steps
SELECT fleet_no, ping_ts::date AS ping_date, count(*) FILTER (metres / gap > 35) AS jumps,
       coalesce(sum(metres) FILTER (metres / gap <= 35), 0) AS distance_m,
       coalesce(sum(gap) FILTER (metres / gap <= 35), 0)::bigint AS tracked_s,
       3.6 * distance_m / nullif(tracked_s, 0) AS avg_speed_kmh
FROM (SELECT *, 2 * 6378137 * asin(sqrt(least(1,
                  sin(radians(lat - last_lat) / 2) ** 2
                  + cos(radians(lat)) * cos(radians(last_lat))
                    * sin(radians(lon - last_lon) / 2) ** 2
                ))) AS metres
      FROM vehicle_steps WHERE gap <= 300)
GROUP BY fleet_no, ping_date
