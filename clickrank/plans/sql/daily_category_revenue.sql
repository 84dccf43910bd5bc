-- Purchases and revenue per day and category.
SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, category_id, count(*) AS purchases, sum(price) AS revenue
FROM behavior_log WHERE event_type = 'purchase' GROUP BY 1, 2
