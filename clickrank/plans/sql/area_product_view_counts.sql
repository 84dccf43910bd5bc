-- Views per cleaned area and product.
SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
FROM behavior_log WHERE address_name IS NOT NULL AND event_type = 'view' GROUP BY 1, 2
