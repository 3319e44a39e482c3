WITH c AS (SELECT customer_id, skin_profile.monk_shade AS monk, lower(skin_profile.undertone) AS ut,
                  lower(skin_profile.skin_tone) AS tone FROM customers
           WHERE is_active AND skin_profile.monk_shade IS NOT NULL AND skin_profile.undertone IS NOT NULL
             AND skin_profile.skin_tone IS NOT NULL),
p AS (SELECT * FROM products WHERE is_active AND monk_scale_min IS NOT NULL AND monk_scale_max IS NOT NULL
        AND skin_tone_compatibility IS NOT NULL AND undertone_compatibility IS NOT NULL)
SELECT c.customer_id, lower(trim(p.category)) AS category, count(DISTINCT p.product_id) AS fitting_products
FROM c JOIN p ON c.monk BETWEEN p.monk_scale_min AND p.monk_scale_max
  AND list_contains(p.undertone_compatibility, c.ut)
  AND list_contains(list_transform(p.skin_tone_compatibility, lambda x: lower(x)), c.tone)
GROUP BY 1, 2
