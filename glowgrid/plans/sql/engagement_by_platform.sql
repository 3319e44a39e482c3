WITH m AS (SELECT * FROM social_mentions
           QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1)
SELECT product_id, lower(trim(platform)) AS platform, count(DISTINCT mention_id) AS mentions,
       sum(likes)::BIGINT AS likes, sum(comments)::BIGINT AS comments, sum(shares)::BIGINT AS shares,
       sum(views)::BIGINT AS views, sum(likes + comments + shares)::BIGINT AS engagement
FROM m GROUP BY 1, 2
