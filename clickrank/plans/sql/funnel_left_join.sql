-- View counts per category left-joined with cart and purchase counts (null-safe keys), zero-filled.
WITH c AS (SELECT category_id, event_type, count(*) AS n FROM behavior_log GROUP BY 1, 2)
SELECT v.category_id, v.n AS view_count, coalesce(k.n, 0) AS cart_count, coalesce(p.n, 0) AS purchase_count
FROM c v
LEFT JOIN c k ON k.category_id IS NOT DISTINCT FROM v.category_id AND k.event_type = 'cart'
LEFT JOIN c p ON p.category_id IS NOT DISTINCT FROM v.category_id AND p.event_type = 'purchase'
WHERE v.event_type = 'view'
