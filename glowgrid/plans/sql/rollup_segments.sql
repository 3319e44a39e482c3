SELECT loyalty_tier, skin_profile.skin_tone AS skin_tone,
       CASE grouping(loyalty_tier, skin_profile.skin_tone) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS grouping_level,
       count(DISTINCT customer_id) AS customer_count, sum(points_balance)::BIGINT AS total_points
FROM customers GROUP BY ROLLUP (loyalty_tier, skin_profile.skin_tone)
