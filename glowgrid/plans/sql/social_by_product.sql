WITH r AS (SELECT DISTINCT * FROM product_reviews),
m AS (SELECT * FROM social_mentions QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1),
ra AS (SELECT product_id, count(DISTINCT review_id) AS review_count, avg(rating) AS avg_rating FROM r GROUP BY 1),
ma AS (SELECT product_id, count(DISTINCT mention_id) AS mention_count,
              sum(likes + comments + shares)::BIGINT AS total_engagement FROM m GROUP BY 1)
SELECT coalesce(ra.product_id, ma.product_id) AS product_id, coalesce(review_count, 0) AS review_count, avg_rating,
       coalesce(mention_count, 0) AS mention_count, total_engagement
FROM ra FULL OUTER JOIN ma ON ra.product_id = ma.product_id
