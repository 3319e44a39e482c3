SELECT loyalty_tier, count(DISTINCT customer_id) AS customer_count, avg(points_balance) AS avg_points,
       sum(points_balance)::BIGINT AS total_points
FROM customers GROUP BY loyalty_tier
