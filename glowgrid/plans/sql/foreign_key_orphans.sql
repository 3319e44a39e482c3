WITH edges(child_table, child_column, parent_table, orphan_rows, orphan_values) AS (
  SELECT 'product_variants', 'product_id', 'products', count(*), count(DISTINCT product_id) FROM product_variants
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'price_history', 'product_id', 'products', count(*), count(DISTINCT product_id) FROM price_history
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'stock_levels', 'product_id', 'products', count(*), count(DISTINCT product_id) FROM stock_levels
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'product_reviews', 'product_id', 'products', count(*), count(DISTINCT product_id) FROM product_reviews
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'social_mentions', 'product_id', 'products', count(*), count(DISTINCT product_id) FROM social_mentions
   WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products WHERE product_id IS NOT NULL)
  UNION ALL SELECT 'price_history', 'variant_id', 'product_variants', count(*), count(DISTINCT variant_id) FROM price_history
   WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT variant_id FROM product_variants WHERE variant_id IS NOT NULL)
  UNION ALL SELECT 'stock_levels', 'variant_id', 'product_variants', count(*), count(DISTINCT variant_id) FROM stock_levels
   WHERE variant_id IS NOT NULL AND variant_id NOT IN (SELECT variant_id FROM product_variants WHERE variant_id IS NOT NULL)
  UNION ALL SELECT 'face_embeddings', 'customer_id', 'customers', count(*), count(DISTINCT customer_id) FROM face_embeddings
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'product_reviews', 'customer_id', 'customers', count(*), count(DISTINCT customer_id) FROM product_reviews
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'cart_events', 'customer_id', 'customers', count(*), count(DISTINCT customer_id) FROM cart_events
   WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
  UNION ALL SELECT 'stock_levels', 'location_id', 'locations', count(*), count(DISTINCT location_id) FROM stock_levels
   WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT location_id FROM locations WHERE location_id IS NOT NULL)
  UNION ALL SELECT 'inventory_transactions', 'stock_id', 'stock_levels', count(*), count(DISTINCT stock_id) FROM inventory_transactions
   WHERE stock_id IS NOT NULL AND stock_id NOT IN (SELECT stock_id FROM stock_levels WHERE stock_id IS NOT NULL))
SELECT * FROM edges
