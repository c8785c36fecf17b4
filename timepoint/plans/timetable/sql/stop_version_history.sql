-- uses: stop_records
WITH dated AS (
  SELECT *, zespol || '/' || slupek AS stop_id,
         try_cast(regexp_extract(obowiazuje_od, '^\d{4}-\d\d-\d\d') AS date) AS valid_from
  FROM stop_records
), winners AS (
  SELECT * FROM dated
  WHERE stop_id IS NOT NULL AND valid_from IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY stop_id, valid_from
                             ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT stop_id, valid_from,
       lead(valid_from) OVER (PARTITION BY stop_id ORDER BY valid_from) AS valid_to,
       nazwa_zespolu AS stop_name,
       try_cast(regexp_extract(szer_geo, '^-?\d+(\.\d+)?$') AS double) AS stop_lat,
       try_cast(regexp_extract(dlug_geo, '^-?\d+(\.\d+)?$') AS double) AS stop_lon
FROM winners
