-- Consecutive event-type pairs within sessions.
WITH o AS (
  SELECT event_type AS from_type,
         lead(event_type) OVER w AS to_type, lead(1) OVER w AS has_next
  FROM behavior_log WHERE user_session IS NOT NULL
  WINDOW w AS (PARTITION BY user_session ORDER BY event_time, arrival_time, event_type ASC NULLS FIRST))
SELECT from_type, to_type, count(*) AS transitions FROM o WHERE has_next IS NOT NULL GROUP BY 1, 2
