-- uses: responses, stop_records, line_records
WITH due AS (
  SELECT 'line' AS kind, zespol, slupek, NULL AS linia FROM stop_records
  UNION SELECT 'departure', zespol, slupek, linia FROM line_records WHERE linia IS NOT NULL
)
SELECT kind || 's' AS request_kind, d.zespol, d.slupek, d.linia,
       count(response_id) AS failed_attempts
FROM due d
LEFT JOIN responses r ON payload_kind = kind AND r.zespol = d.zespol AND r.slupek = d.slupek
                     AND r.linia IS NOT DISTINCT FROM d.linia
WHERE d.zespol IS NOT NULL AND d.slupek IS NOT NULL
GROUP BY ALL
HAVING count(result) = 0
