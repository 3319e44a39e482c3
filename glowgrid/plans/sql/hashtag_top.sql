WITH m AS (SELECT * FROM social_mentions WHERE content_text IS NOT NULL AND posted_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1),
t AS (SELECT product_id, posted_at::DATE AS day, lower(unnest(regexp_extract_all(content_text, '#([\p{L}\p{N}_]+)', 1))) AS tag FROM m),
c AS (SELECT product_id, day, tag, count(*) AS n FROM t GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id, day ORDER BY n DESC, tag) AS rn,
             sum(n) OVER (PARTITION BY product_id, day) AS total FROM c)
SELECT product_id, day, list(tag ORDER BY rn) FILTER (WHERE rn <= 3) AS top_hashtags, any_value(total)::BIGINT AS hashtag_count
FROM r GROUP BY 1, 2
