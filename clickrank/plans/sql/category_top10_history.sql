-- The ten top categories by all rows arrived until the end of each arrival day.
WITH days AS (SELECT DISTINCT arrival_time::DATE AS day FROM behavior_log),
f AS (
  SELECT day, category_id,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM days JOIN behavior_log ON arrival_time::DATE <= day GROUP BY day, category_id)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY view_count DESC, cart_count DESC, purchase_count DESC,
                                                       category_id ASC NULLS LAST) AS rank
FROM f WHERE view_count > 0 QUALIFY rank <= 10
