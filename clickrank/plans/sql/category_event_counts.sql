-- Rows per category and event type as stored.
SELECT category_id, event_type, count(*) AS event_count FROM behavior_log GROUP BY 1, 2
