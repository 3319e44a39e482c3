SELECT brand, count(DISTINCT product_id) AS product_count,
       round(sum(current_price)::DECIMAL(38,6) / count(current_price), 6)::DECIMAL(16,6) AS avg_price,
       min(current_price) AS min_price, max(current_price) AS max_price
FROM products GROUP BY brand
