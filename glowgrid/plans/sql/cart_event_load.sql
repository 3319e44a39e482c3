SELECT DISTINCT * FROM cart_events
