WITH p AS (SELECT * FROM products WHERE is_active),
pieces AS (SELECT product_id, list_filter(list_transform(string_split(ingredients, ','), lambda x: trim(x)), lambda x: x <> '') AS l
           FROM p WHERE ingredients IS NOT NULL),
e AS (SELECT product_id, generate_subscripts(l, 1) AS position, unnest(l) AS ingredient_name FROM pieces),
f AS (SELECT *, trim(lower(split_part(ingredient_name, '(', 1))) AS normalized_name,
             lower(ingredient_name) LIKE '%fragrance%' OR lower(ingredient_name) LIKE '%parfum%' AS is_allergen,
             CASE WHEN lower(ingredient_name) LIKE '%fragrance%' THEN 'fragrance' END AS allergen_type FROM e)
SELECT product_id || ':product' AS doc_id, product_id, 'product' AS content_type,
       concat_ws(' ', name, brand, category, subcategory, description) AS content, brand, category, current_price AS price
FROM p
UNION ALL
SELECT f.product_id || ':ingredient:' || f.position, f.product_id, 'ingredient',
       ingredient_name || ' (' || normalized_name || ')' ||
       CASE WHEN is_allergen THEN ' [ALLERGEN: ' || coalesce(allergen_type, 'unknown') || ']' ELSE '' END,
       p.brand, p.category, p.current_price
FROM f JOIN p ON f.product_id = p.product_id
