-- Cart rows without a purchase or removal of the product within the hour.
WITH b AS (SELECT * FROM behavior_log WHERE product_id IS NOT NULL AND arrival_time <= event_time + INTERVAL 2 HOUR)
SELECT DISTINCT user_id, product_id, event_time AS cart_time FROM b
WHERE event_type = 'cart' AND NOT EXISTS (
  SELECT 1 FROM b e WHERE e.event_type IN ('purchase', 'remove_from_cart') AND e.user_id = b.user_id AND e.product_id = b.product_id
                      AND e.event_time BETWEEN b.event_time AND b.event_time + INTERVAL 1 HOUR)
