WITH m AS (SELECT * FROM social_mentions
           QUALIFY row_number() OVER (PARTITION BY mention_id ORDER BY ingested_at DESC) = 1),
h AS (SELECT date_trunc('hour', posted_at) AS window_start, product_id, count(DISTINCT mention_id) AS velocity,
             avg(sentiment_score) AS mean_sentiment, list_sort(list_distinct(list(lower(trim(platform))))) AS platforms
      FROM m WHERE posted_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, velocity * (1 + coalesce(mean_sentiment, 0)) AS score,
             avg(velocity) OVER (PARTITION BY product_id ORDER BY window_start
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_mean FROM h)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, product_id, velocity, mean_sentiment, platforms,
       score::DOUBLE AS score, (rank() OVER (PARTITION BY window_start ORDER BY score DESC))::INT AS trend_rank,
       coalesce(velocity >= 3 * prior_mean, false) AS is_viral
FROM s
