WITH r AS (SELECT DISTINCT * FROM product_reviews WHERE is_approved AND rating BETWEEN 1 AND 5
           AND reviewer_skin_tone IS NOT NULL AND reviewer_skin_type IS NOT NULL AND reviewer_undertone IS NOT NULL)
SELECT product_id, lower(trim(reviewer_skin_tone)) AS skin_tone, lower(trim(reviewer_skin_type)) AS skin_type,
       lower(trim(reviewer_undertone)) AS undertone, count(DISTINCT review_id) AS review_count, avg(rating) AS avg_rating
FROM r GROUP BY 1, 2, 3, 4
