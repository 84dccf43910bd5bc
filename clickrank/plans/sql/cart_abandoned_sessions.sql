-- Sessions with cart events and no purchase.
SELECT user_session, count(*) FILTER (WHERE event_type = 'cart') AS cart_events,
       count(DISTINCT product_id) FILTER (WHERE event_type = 'cart') AS carted_products,
       max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart_time
FROM behavior_log WHERE user_session IS NOT NULL GROUP BY 1
HAVING count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
