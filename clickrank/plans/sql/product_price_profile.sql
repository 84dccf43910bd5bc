-- Price range and sighting span per product.
SELECT product_id, count(DISTINCT price) AS distinct_prices, min(price) AS min_price, max(price) AS max_price,
       min(event_time) AS first_seen, max(event_time) AS last_seen, count(*) AS rows
FROM behavior_log WHERE product_id IS NOT NULL AND price IS NOT NULL GROUP BY 1
