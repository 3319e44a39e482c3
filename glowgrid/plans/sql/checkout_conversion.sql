WITH e AS (SELECT DISTINCT * FROM cart_events),
c AS (SELECT session_id, min(event_ts) AS created_ts FROM e WHERE op = 'create' AND session_id IS NOT NULL GROUP BY 1),
k AS (SELECT c.session_id, min(e.event_ts) AS first_checkout_ts FROM c JOIN e ON e.session_id = c.session_id
      WHERE e.op = 'checkout' AND e.event_ts >= c.created_ts GROUP BY 1)
SELECT c.session_id, created_ts, first_checkout_ts,
       coalesce(first_checkout_ts <= created_ts + INTERVAL 24 HOUR, false) AS converted
FROM c LEFT JOIN k ON c.session_id = k.session_id
