-- Product pairs bought together in at least two sessions.
WITH b AS (
  SELECT DISTINCT user_session, product_id FROM behavior_log
  WHERE event_type = 'purchase' AND user_session IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, c.product_id AS product_b, count(*) AS sessions
FROM b a JOIN b c ON a.user_session = c.user_session AND a.product_id < c.product_id
GROUP BY 1, 2 HAVING count(*) >= 2
