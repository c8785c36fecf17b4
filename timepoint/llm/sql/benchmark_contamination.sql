-- The words of each document that lie in ten consecutive words of an item, or in a shorter item.
WITH texts AS (
  SELECT *, regexp_extract_all(
              translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                        'abcdefghijklmnopqrstuvwxyz'),
              '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
        UNION ALL SELECT false, doc_id, text FROM documents)
), item_windows AS (
  SELECT DISTINCT id AS item_id, width, array_to_string(words[start:start + width - 1], ' ') AS run
  FROM (SELECT *, least(len(words), 10) AS width, unnest(range(1, len(words) - width + 2)) AS start
        FROM texts WHERE is_item AND len(words) > 0)
), document_windows AS (
  SELECT id, width, unnest(starts) AS start,
         unnest([array_to_string(words[s:s + width - 1], ' ') FOR s IN starts]) AS run
  FROM (SELECT *, range(1, len(words) - width + 2) AS starts
        FROM texts, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item)
), hits AS (
  SELECT id, count(DISTINCT word) AS n_hit,
         list_sort(list(DISTINCT item_id::varchar) FILTER (item_id IS NOT NULL)) AS items
  FROM (SELECT id, item_id, unnest(range(start, start + width)) AS word
        FROM document_windows JOIN item_windows USING (width, run))
  GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
       coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
       hits.id IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
