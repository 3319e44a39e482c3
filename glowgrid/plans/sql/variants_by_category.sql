SELECT p.category, count(DISTINCT v.variant_id) AS variant_count, count(DISTINCT v.product_id) AS product_count
FROM product_variants v LEFT JOIN products p ON v.product_id = p.product_id GROUP BY p.category
