-- Views and purchases below and at a product's regular price, the price it had on the most days.
WITH priced AS (SELECT *, event_time::DATE AS day FROM behavior_log WHERE product_id IS NOT NULL AND price IS NOT NULL),
days AS (SELECT product_id, price, count(DISTINCT day) AS n FROM priced GROUP BY ALL),
regular AS (SELECT product_id, price AS regular FROM days QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY n DESC, price DESC) = 1),
counts AS (
  SELECT category_id,
         count(*) FILTER (event_type = 'view' AND price < regular) AS reduced_views, count(*) FILTER (event_type = 'purchase' AND price < regular) AS reduced_purchases,
         count(*) FILTER (event_type = 'view' AND price >= regular) AS regular_views, count(*) FILTER (event_type = 'purchase' AND price >= regular) AS regular_purchases
  FROM priced JOIN regular USING (product_id) WHERE event_type IN ('view', 'purchase') GROUP BY category_id)
SELECT category_id, reduced_views, reduced_purchases, reduced_purchases / nullif(reduced_views, 0) AS reduced_rate,
       regular_views, regular_purchases, regular_purchases / nullif(regular_views, 0) AS regular_rate FROM counts
