SELECT 'rating_range' AS rule, 'product_reviews' AS table_name, count(*) FILTER (WHERE rating < 1 OR rating > 5) AS violations FROM product_reviews
UNION ALL SELECT 'sentiment_range', 'social_mentions', count(*) FILTER (WHERE sentiment_score < -1 OR sentiment_score > 1) FROM social_mentions
UNION ALL SELECT 'quality_range', 'face_embeddings', count(*) FILTER (WHERE quality_score < 0 OR quality_score > 1) FROM face_embeddings
UNION ALL SELECT 'monk_range', 'products', count(*) FILTER (WHERE monk_scale_min < 1 OR monk_scale_min > 10 OR monk_scale_max < 1
          OR monk_scale_max > 10 OR monk_scale_min > monk_scale_max) FROM products
UNION ALL SELECT 'reserved_le_on_hand', 'stock_levels', count(*) FILTER (WHERE quantity_reserved > quantity_on_hand) FROM stock_levels
UNION ALL SELECT 'negative_stock', 'stock_levels', count(*) FILTER (WHERE quantity_on_hand < 0) FROM stock_levels
UNION ALL SELECT 'promo_dates', 'promotions', count(*) FILTER (WHERE end_date < start_date) FROM promotions
UNION ALL SELECT 'platform_domain', 'social_mentions', count(*) FILTER (WHERE platform NOT IN ('instagram', 'tiktok', 'twitter', 'youtube', 'pinterest')) FROM social_mentions
UNION ALL SELECT 'tier_domain', 'customers', count(*) FILTER (WHERE loyalty_tier NOT IN ('Bronze', 'Silver', 'Gold', 'Platinum')) FROM customers
UNION ALL SELECT 'discount_domain', 'promotions', count(*) FILTER (WHERE discount_type NOT IN ('percentage', 'fixed', 'bogo', 'free_shipping')) FROM promotions
