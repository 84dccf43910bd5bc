-- Deepest funnel stage per session.
SELECT user_session, count(*) AS events,
       CASE WHEN bool_or(event_type = 'purchase') THEN 'purchase' WHEN bool_or(event_type = 'cart') THEN 'cart'
            WHEN bool_or(event_type = 'view') THEN 'view' ELSE 'none' END AS stage
FROM behavior_log WHERE user_session IS NOT NULL GROUP BY 1
