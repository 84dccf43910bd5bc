-- Sessions from 30-minute inactivity gaps per shopper.
WITH o AS (
  SELECT user_id, event_time, event_type,
         lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM behavior_log),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_new FROM o),
n AS (
  -- Among rows with equal times the one that starts a session comes first, so ties never split.
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time, is_new DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM s)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM n GROUP BY user_id, sid
