SELECT embedding_id, customer_id,
  CASE WHEN embedding IS NULL THEN 'null_vector'
       WHEN len(embedding) <> 128 THEN 'wrong_length'
       WHEN list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x) OR isinf(x))) THEN 'non_finite'
       ELSE 'ok' END AS status
FROM face_embeddings
