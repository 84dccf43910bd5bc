-- One line per session.
SELECT user_session, count(DISTINCT user_id) AS users, min(event_time) AS start_time, max(event_time) AS end_time,
       ((epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6)::DOUBLE AS duration_seconds,
       count(*) AS events, count(DISTINCT product_id) AS products,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
       coalesce(sum(price) FILTER (WHERE event_type = 'purchase'), 0.0) AS revenue
FROM behavior_log WHERE user_session IS NOT NULL GROUP BY 1
