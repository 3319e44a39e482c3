WITH pieces AS (
  SELECT product_id, list_filter(list_transform(string_split(ingredients, ','), lambda x: trim(x)), lambda x: x <> '') AS l
  FROM products WHERE ingredients IS NOT NULL),
e AS (SELECT product_id, generate_subscripts(l, 1) AS position, unnest(l) AS ingredient_name FROM pieces)
SELECT product_id, position::INT AS position, ingredient_name,
       trim(lower(split_part(ingredient_name, '(', 1))) AS normalized_name, position <= 3 AS is_active,
       lower(ingredient_name) LIKE '%fragrance%' OR lower(ingredient_name) LIKE '%parfum%' AS is_allergen,
       CASE WHEN lower(ingredient_name) LIKE '%fragrance%' THEN 'fragrance' END AS allergen_type
FROM e
