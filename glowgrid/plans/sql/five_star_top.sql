WITH r AS (SELECT DISTINCT * FROM product_reviews WHERE is_approved AND rating BETWEEN 1 AND 5),
s AS (SELECT product_id, count(*) FILTER (WHERE rating = 5) AS five_star_count, avg(rating) AS avg_rating
      FROM r GROUP BY product_id)
SELECT (row_number() OVER (ORDER BY five_star_count DESC, s.product_id))::INT AS rank, s.product_id, p.name, p.brand,
       five_star_count, avg_rating
FROM s LEFT JOIN products p ON s.product_id = p.product_id
ORDER BY five_star_count DESC, s.product_id LIMIT 10
