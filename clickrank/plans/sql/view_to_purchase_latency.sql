-- First view to first purchase per shopper and product.
WITH fp AS (
  SELECT user_id, product_id, min(event_time) AS first_purchase FROM behavior_log
  WHERE event_type = 'purchase' AND product_id IS NOT NULL GROUP BY 1, 2),
fv AS (
  SELECT fp.user_id, fp.product_id, min(b.event_time) AS first_view
  FROM fp JOIN behavior_log b ON b.user_id = fp.user_id AND b.product_id = fp.product_id
  WHERE b.event_type = 'view' AND b.event_time <= fp.first_purchase GROUP BY 1, 2)
SELECT fp.user_id, fp.product_id, fv.first_view, fp.first_purchase,
       ((epoch_us(fp.first_purchase) - epoch_us(fv.first_view)) / 1e6)::DOUBLE AS latency_seconds
FROM fp LEFT JOIN fv USING (user_id, product_id)
