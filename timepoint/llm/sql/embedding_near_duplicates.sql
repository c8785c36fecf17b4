-- The links and components that comparing every two vectors of a label gives.
WITH RECURSIVE usable AS (
  SELECT vec_id, label, embedding::double[] AS vector
  FROM embeddings
  WHERE list_count(embedding) = len(embedding) AND list_bool_and([isfinite(x) FOR x IN embedding])
    AND list_bool_or([x <> 0 FOR x IN embedding])
), links AS (
  SELECT a.vec_id, b.vec_id AS other
  FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector)
  WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
), reachable(vec_id, other) AS (
  SELECT vec_id, vec_id FROM embeddings
  UNION
  SELECT r.vec_id, l.other FROM reachable r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(other) AS component_id, vec_id = min(other) AS kept
FROM reachable
GROUP BY vec_id
