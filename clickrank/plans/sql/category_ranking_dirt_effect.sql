-- Category ranks from rows as stored and from cleaned rows.
WITH mended AS (
  SELECT * REPLACE (lower(trim(event_type, ' ')) AS event_type) FROM (SELECT DISTINCT * FROM behavior_log)),
people AS (
  SELECT * FROM mended WHERE user_id NOT IN (
    SELECT user_id FROM mended GROUP BY user_id HAVING count(*) >= 100 AND count(*) FILTER (WHERE event_type = 'view') = count(*))),
rows AS (SELECT 'raw' AS side, category_id, event_type FROM behavior_log UNION ALL SELECT 'clean', category_id, event_type FROM people),
f AS (
  SELECT side, category_id, count(*) FILTER (WHERE event_type = 'view') AS views, count(*) FILTER (WHERE event_type = 'cart') AS carts,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchases
  FROM rows GROUP BY side, category_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY side ORDER BY views DESC, carts DESC, purchases DESC, category_id ASC NULLS LAST) AS rank
  FROM f WHERE views > 0)
SELECT category_id, max(rank) FILTER (WHERE side = 'raw') AS raw_rank, max(views) FILTER (WHERE side = 'raw') AS raw_views,
       max(rank) FILTER (WHERE side = 'clean') AS clean_rank, max(views) FILTER (WHERE side = 'clean') AS clean_views
FROM r GROUP BY category_id
