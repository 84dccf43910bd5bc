-- Each day's ten most viewed categories.
WITH f AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, category_id,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM behavior_log GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY day ORDER BY view_count DESC, cart_count DESC,
                                      purchase_count DESC, category_id ASC NULLS LAST) AS rank
FROM f WHERE view_count > 0 QUALIFY rank <= 10
