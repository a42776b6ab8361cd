WITH RECURSIVE comparable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x <> 0)) > 0),
pairs AS MATERIALIZED (
    SELECT x.vec_id AS a, y.vec_id AS b, x.vector AS u, y.vector AS v
    FROM comparable x JOIN comparable y
        ON x.label = y.label AND len(x.vector) = len(y.vector) AND x.vec_id <> y.vec_id),
links AS (SELECT a, b FROM pairs WHERE list_cosine_similarity(u, v) >= 0.93),
reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT vec_id, b FROM reached JOIN links ON a = other)
SELECT vec_id, (SELECT count(*) FROM links WHERE a = vec_id) AS n_links,
    min(other) AS component_id, vec_id = min(other) AS kept
FROM reached GROUP BY vec_id
