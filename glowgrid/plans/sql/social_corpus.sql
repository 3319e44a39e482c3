WITH r AS (SELECT DISTINCT * FROM product_reviews WHERE is_approved),
m AS (SELECT * FROM social_mentions QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1)
SELECT review_id AS doc_id, 'review' AS content_type, product_id, concat_ws(' ', title, review_text) AS content, platform,
       customer_id AS author, rating::INT AS rating, helpful_votes::BIGINT AS engagement, reviewer_skin_tone,
       reviewer_undertone, created_at AS posted_at FROM r
UNION ALL
SELECT mention_id, 'social_mention', product_id, content_text, platform, author_handle, NULL, (likes + comments + shares)::BIGINT,
       NULL, NULL, posted_at FROM m
