SELECT s.location_id, l.location_type, sum(quantity_on_hand)::BIGINT AS total_on_hand,
       sum(quantity_reserved)::BIGINT AS total_reserved,
       sum(quantity_on_hand - quantity_reserved)::BIGINT AS total_available,
       count(DISTINCT CASE WHEN quantity_on_hand <= reorder_point THEN stock_id END) AS low_stock_count,
       count(DISTINCT product_id) AS product_count
FROM stock_levels s JOIN locations l ON s.location_id = l.location_id GROUP BY s.location_id, l.location_type
