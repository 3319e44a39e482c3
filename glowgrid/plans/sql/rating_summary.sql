WITH r AS (SELECT DISTINCT * FROM product_reviews WHERE is_approved AND rating BETWEEN 1 AND 5)
SELECT product_id, count(DISTINCT review_id) AS review_count, avg(rating) AS avg_rating,
       count(*) FILTER (WHERE rating = 5) AS five_star_count,
       avg(rating) >= 4.0 AND count(DISTINCT review_id) >= 100 AS highly_rated
FROM r GROUP BY product_id
