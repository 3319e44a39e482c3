WITH t AS (SELECT DISTINCT * FROM inventory_transactions),
s AS (SELECT transaction_id, stock_id, created_at,
             (CASE WHEN lower(transaction_type) IN ('received', 'released', 'returned') THEN quantity
                   WHEN lower(transaction_type) IN ('sold', 'reserved') THEN -quantity
                   WHEN lower(transaction_type) = 'adjusted' THEN quantity ELSE 0 END)::INT AS signed_quantity
      FROM t)
SELECT *, sum(signed_quantity) OVER (PARTITION BY stock_id ORDER BY created_at NULLS FIRST, transaction_id NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running_change
FROM s
