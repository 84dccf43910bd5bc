-- Buyers in the most viewed category.
WITH top AS (
  SELECT category_id FROM behavior_log WHERE event_type = 'view' AND category_id IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, category_id LIMIT 1)
SELECT user_id, b.category_id, count(*) AS purchases, coalesce(sum(price), 0.0) AS spend
FROM behavior_log b JOIN top USING (category_id)
WHERE event_type = 'purchase' GROUP BY 1, 2
