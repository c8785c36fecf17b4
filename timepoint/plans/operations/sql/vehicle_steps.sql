-- uses: sound_pings
-- Each position of a physical vehicle beside its previous one.
SELECT fleet_no, ping_ts, lat, lon,
       lag(lat) OVER track AS last_lat, lag(lon) OVER track AS last_lon,
       ping_epoch - lag(ping_epoch) OVER track AS gap
FROM (SELECT * FROM sound_pings
      QUALIFY row_number() OVER (PARTITION BY fleet_no, ping_ts ORDER BY lat, lon) = 1)
WINDOW track AS (PARTITION BY fleet_no ORDER BY ping_ts)
