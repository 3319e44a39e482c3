SELECT s.stock_id, s.product_id, s.variant_id, s.location_id, l.location_type, s.quantity_on_hand,
       s.reorder_quantity AS order_quantity
FROM stock_levels s JOIN locations l ON s.location_id = l.location_id
WHERE l.is_active AND s.reorder_point IS NOT NULL AND s.quantity_on_hand <= s.reorder_point
