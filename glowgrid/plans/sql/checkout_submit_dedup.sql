WITH e AS (SELECT DISTINCT * FROM cart_events WHERE op = 'checkout'),
p AS (SELECT session_id, idempotency_key, arg_min(event_id, (event_ts, event_id)) AS first_event_id,
             min(event_ts) AS first_ts, count(DISTINCT event_id) AS deliveries FROM e GROUP BY 1, 2),
k AS (SELECT session_id, count(DISTINCT idempotency_key) AS keys_for_session FROM e GROUP BY 1)
SELECT p.*, k.keys_for_session FROM p LEFT JOIN k ON p.session_id IS NOT DISTINCT FROM k.session_id
