WITH h AS (SELECT DISTINCT * FROM price_history),
c AS (SELECT history_id, product_id, variant_id, effective_date, price,
             lag(price) OVER w AS prev_price, lead(effective_date) OVER w AS valid_to
      FROM h WINDOW w AS (PARTITION BY product_id, variant_id ORDER BY effective_date NULLS FIRST, created_at NULLS FIRST, history_id NULLS FIRST))
SELECT *, CASE WHEN prev_price IS NULL OR prev_price = 0 THEN NULL
               ELSE round((price - prev_price) * 100 / prev_price, 2)::DECIMAL(12,2) END AS change_pct
FROM c
