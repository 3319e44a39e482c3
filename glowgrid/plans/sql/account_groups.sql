WITH RECURSIVE ok AS (
    SELECT customer_id, arg_min(embedding, embedding_id)::DOUBLE[] AS vec FROM face_embeddings
    WHERE is_primary AND is_active AND len(embedding) = 128 AND customer_id IN (SELECT customer_id FROM customers)
      AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) GROUP BY 1),
links AS (
    SELECT a.customer_id AS a, b.customer_id AS b FROM customers a JOIN customers b
    ON lower(trim(a.email)) = lower(trim(b.email)) AND trim(a.email) <> '' AND a.customer_id <> b.customer_id
    UNION
    SELECT a.customer_id, b.customer_id FROM ok a JOIN ok b ON a.customer_id <> b.customer_id AND list_distance(a.vec, b.vec) < 0.55),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a)
SELECT a AS customer_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a
