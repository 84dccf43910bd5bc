-- Shoppers buying on at least two days.
SELECT user_id, count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) AS purchase_days, count(*) AS purchases,
       coalesce(sum(price), 0.0) AS spend
FROM behavior_log WHERE event_type = 'purchase' GROUP BY 1
HAVING count(DISTINCT CAST(timezone('UTC', event_time) AS DATE)) >= 2
