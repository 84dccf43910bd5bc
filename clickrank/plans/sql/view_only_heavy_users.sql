-- Users with only exact view rows, at least 100 of them.
SELECT user_id, count(*) AS views, count(DISTINCT user_session) AS sessions, count(DISTINCT product_id) AS products
FROM behavior_log GROUP BY 1
HAVING count(*) >= 100 AND count(*) = count(*) FILTER (WHERE event_type = 'view')
