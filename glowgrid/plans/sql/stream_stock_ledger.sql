WITH t AS (SELECT DISTINCT * FROM inventory_transactions)
SELECT stock_id, sum(CASE WHEN lower(transaction_type) IN ('received', 'released', 'returned') THEN quantity
                          WHEN lower(transaction_type) IN ('sold', 'reserved') THEN -quantity
                          WHEN lower(transaction_type) = 'adjusted' THEN quantity ELSE 0 END)::BIGINT AS net_change,
       count(*) AS movements, max(created_at) AS last_movement_at
FROM t GROUP BY stock_id
