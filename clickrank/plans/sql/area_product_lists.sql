-- Per area, viewed products from most to least viewed.
WITH c AS (
  SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
  FROM behavior_log WHERE address_name IS NOT NULL AND event_type = 'view' GROUP BY 1, 2)
SELECT area, list({'product_id': product_id, 'view_count': view_count}
                  ORDER BY view_count DESC, product_id ASC NULLS LAST) AS products
FROM c GROUP BY area
