-- Per-category funnel totals over every row, zero when a type is missing.
SELECT category_id,
       count(*) FILTER (WHERE event_type = 'view') AS view_count,
       count(*) FILTER (WHERE event_type = 'cart') AS cart_count,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchase_count
FROM behavior_log GROUP BY category_id
