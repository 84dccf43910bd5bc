-- Seven-day trailing average of daily views, missing days as zero.
WITH d AS (
  SELECT category_id, CAST(timezone('UTC', event_time) AS DATE) AS day, count(*) AS views
  FROM behavior_log WHERE event_type = 'view' AND category_id IS NOT NULL GROUP BY 1, 2),
last AS (SELECT max(CAST(timezone('UTC', event_time) AS DATE)) AS last_day FROM behavior_log WHERE event_type = 'view'),
cal AS (
  SELECT category_id, CAST(unnest(generate_series(min(day), (SELECT last_day FROM last), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY category_id),
f AS (SELECT c.category_id, c.day, coalesce(d.views, 0)::BIGINT AS views FROM cal c LEFT JOIN d USING (category_id, day))
SELECT *, sum(views) OVER (PARTITION BY category_id ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS avg_7d
FROM f
