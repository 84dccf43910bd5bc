-- View-to-cart and view-to-purchase rates per viewed category.
WITH f AS (
  SELECT category_id,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM behavior_log GROUP BY category_id)
SELECT *, cart_count / view_count AS cart_rate, purchase_count / view_count AS purchase_rate
FROM f WHERE view_count > 0
