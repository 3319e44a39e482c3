SELECT f.customer_id, count(*) AS vectors_deactivated
FROM face_embeddings f JOIN customers c ON f.customer_id = c.customer_id
WHERE c.is_active = false GROUP BY f.customer_id
