-- uses: stop_positions, walking_transfers
WITH RECURSIVE walks AS (
  SELECT stop_a, stop_b FROM walking_transfers UNION SELECT stop_b, stop_a FROM walking_transfers
), reach AS (
  SELECT stop_id, stop_id AS other FROM stop_positions
  UNION SELECT stop_id, stop_b FROM reach JOIN walks ON stop_a = other
)
SELECT r.stop_id, min(other) AS area_id, count(*) AS area_stops,
       len(list_distinct(flatten(list(lines)))) AS area_lines
FROM reach r JOIN stop_positions p ON p.stop_id = other
GROUP BY r.stop_id
