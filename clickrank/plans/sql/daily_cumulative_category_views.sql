-- Daily views per category and running total.
WITH d AS (
  SELECT category_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS views
  FROM behavior_log WHERE event_type = 'view' AND category_id IS NOT NULL GROUP BY 1, 2)
SELECT *, sum(views) OVER (PARTITION BY category_id ORDER BY day)::BIGINT AS cumulative_views FROM d
