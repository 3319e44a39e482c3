SELECT s.product_id, s.location_id, l.name, l.city, sum(quantity_on_hand - quantity_reserved)::BIGINT AS available
FROM stock_levels s JOIN locations l ON s.location_id = l.location_id
WHERE l.is_active AND l.is_pickup_enabled
GROUP BY 1, 2, 3, 4 HAVING sum(quantity_on_hand - quantity_reserved) > 0
