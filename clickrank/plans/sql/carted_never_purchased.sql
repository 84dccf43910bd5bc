-- Products carted but never bought, per shopper.
SELECT user_id, product_id, count(*) FILTER (WHERE event_type = 'cart') AS cart_events,
       max(event_time) FILTER (WHERE event_type = 'cart') AS last_cart_time
FROM behavior_log WHERE product_id IS NOT NULL GROUP BY 1, 2
HAVING count(*) FILTER (WHERE event_type = 'cart') > 0 AND count(*) FILTER (WHERE event_type = 'purchase') = 0
