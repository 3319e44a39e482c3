WITH ok AS (SELECT * FROM face_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 128
            AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x)))),
act AS (SELECT customer_id FROM customers WHERE is_active),
src AS (SELECT customer_id, arg_min(embedding, embedding_id) AS vec FROM ok
        WHERE is_primary AND is_active AND customer_id IN (SELECT customer_id FROM act) GROUP BY 1),
cand AS (SELECT * FROM ok WHERE is_active AND customer_id IN (SELECT customer_id FROM act)),
s AS (SELECT src.customer_id, cand.customer_id AS similar_customer_id, cand.embedding_id,
             list_cosine_similarity(src.vec::DOUBLE[], cand.embedding::DOUBLE[]) AS sim
      FROM src JOIN cand ON src.customer_id <> cand.customer_id),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY sim DESC, embedding_id) AS rank FROM s
      WHERE sim >= 0.80)
SELECT customer_id, rank::INT AS rank, similar_customer_id, embedding_id, round(sim, 6) AS similarity FROM r
WHERE rank <= 10
