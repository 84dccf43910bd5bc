-- Views and purchases of each category by the rank that the published ranking showed for it at the time.
WITH versions AS (
  SELECT committed_at, max(run_id) AS run_id FROM publish_runs WHERE table_name = 'top10' AND committed_at IS NOT NULL GROUP BY committed_at),
ranks AS (
  SELECT run_id, value AS category_id, min(regexp_extract(row_key, '([0-9]+)$', 1)::BIGINT) AS rank FROM publish_cells
  WHERE family = 'top10_category' AND qualifier = 'category_id' AND regexp_full_match(row_key, 'row_key_top[0-9]+') GROUP BY ALL),
events AS (
  SELECT b.category_id, b.event_type, v.run_id FROM behavior_log b ASOF JOIN versions v ON b.event_time >= v.committed_at
  WHERE b.event_type IN ('view', 'purchase') AND b.category_id IS NOT NULL)
SELECT category_id, rank, count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'purchase') AS purchases
FROM events LEFT JOIN ranks USING (run_id, category_id) GROUP BY ALL
