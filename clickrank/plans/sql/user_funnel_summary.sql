-- Per shopper funnel counts, sessions and activity span.
SELECT user_id, count(*) FILTER (WHERE event_type = 'view') AS views,
       count(*) FILTER (WHERE event_type = 'cart') AS carts,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       count(DISTINCT user_session) AS sessions, min(event_time) AS first_event, max(event_time) AS last_event
FROM behavior_log GROUP BY user_id
