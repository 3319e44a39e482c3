WITH e AS (SELECT DISTINCT * FROM cart_events WHERE customer_id IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(event_ts) OVER w IS NULL OR event_ts - lag(event_ts) OVER w >= INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_session
      FROM e WINDOW w AS (PARTITION BY customer_id ORDER BY event_ts, event_id)),
s AS (SELECT *, sum(new_session) OVER (PARTITION BY customer_id ORDER BY event_ts, event_id
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(event_ts) AS session_start, max(event_ts) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events, count(DISTINCT session_id) AS carts, bool_or(op = 'checkout') AS checked_out
FROM s GROUP BY customer_id, sid
