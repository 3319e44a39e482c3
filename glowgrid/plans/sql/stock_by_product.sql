SELECT product_id, count(DISTINCT location_id) AS location_count, sum(quantity_on_hand)::BIGINT AS total_on_hand,
       sum(quantity_on_hand - quantity_reserved)::BIGINT AS total_available
FROM stock_levels GROUP BY product_id
