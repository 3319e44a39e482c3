WITH ok AS (SELECT * FROM face_embeddings WHERE embedding IS NOT NULL AND len(embedding) = 128
            AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) AND is_active
            AND customer_id IN (SELECT customer_id FROM customers WHERE is_active)),
pick AS (SELECT customer_id, embedding_id FROM ok
         QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, embedding_id) = 1)
SELECT pick.customer_id, pick.embedding_id FROM pick
WHERE pick.customer_id NOT IN (SELECT customer_id FROM ok WHERE is_primary)
