SELECT stock_id, product_id, variant_id, location_id, (quantity_on_hand - quantity_reserved)::INT AS available,
       quantity_on_hand - quantity_reserved > 0 AS in_stock, quantity_on_hand <= reorder_point AS needs_reorder,
       CASE WHEN quantity_on_hand - quantity_reserved <= 0 THEN 'out of stock'
            WHEN quantity_on_hand - quantity_reserved < 10 THEN 'low stock' END AS stock_insight
FROM stock_levels
