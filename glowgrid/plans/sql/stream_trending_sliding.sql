WITH m AS (SELECT * FROM social_mentions WHERE posted_at IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1),
w AS (SELECT m.*, date_trunc('hour', posted_at) - INTERVAL (h) HOUR AS window_start
      FROM m, range(0, 24) AS r(h))
SELECT window_start, window_start + INTERVAL 24 HOUR AS window_end, product_id, count(DISTINCT mention_id) AS mentions,
       avg(sentiment_score) AS mean_sentiment
FROM w GROUP BY 1, 2, 3
