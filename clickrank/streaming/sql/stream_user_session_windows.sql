-- Sessions per user from 30-minute gaps over rows at most two hours late; end is last event + 30 minutes.
WITH r AS (
  SELECT user_id, event_time FROM behavior_log WHERE NOT (arrival_time > event_time + INTERVAL 2 HOUR)),
o AS (SELECT *, lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) AS prev FROM r),
s AS (
  SELECT *, CASE WHEN prev IS NULL OR event_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS is_new FROM o),
n AS (
  -- Among rows with equal times the one that starts a session comes first, so ties never split.
  SELECT *, sum(is_new) OVER (PARTITION BY user_id ORDER BY event_time, is_new DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM s)
SELECT user_id, min(event_time) AS session_start, max(event_time) + INTERVAL 30 MINUTE AS session_end,
       count(*) AS events
FROM n GROUP BY user_id, sid
