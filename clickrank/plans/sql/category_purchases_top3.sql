-- Three most purchased products per category.
SELECT category_id, product_id, count(*) AS purchases,
       row_number() OVER (PARTITION BY category_id ORDER BY count(*) DESC, product_id) AS rank
FROM behavior_log
WHERE event_type = 'purchase' AND category_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY 1, 2 QUALIFY rank <= 3
