-- Every viewed category with zero-filled funnel counts, ranked.
WITH f AS (
  SELECT category_id,
         count(*) FILTER (WHERE event_type = 'view') AS view_count,
         count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
  FROM behavior_log GROUP BY category_id)
SELECT *, row_number() OVER (ORDER BY view_count DESC, cart_count DESC, purchase_count DESC,
                                      category_id ASC NULLS LAST) AS rank
FROM f WHERE view_count > 0
