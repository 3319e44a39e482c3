SELECT discount_type, applies_to, count(DISTINCT promotion_id) AS promotion_count,
       count(DISTINCT CASE WHEN is_active THEN promotion_id END) AS active_promos
FROM promotions GROUP BY discount_type, applies_to
