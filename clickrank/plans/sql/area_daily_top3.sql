-- Each day's and area's three most viewed products.
WITH c AS (
  SELECT CAST(timezone('UTC', event_time) AS DATE) AS day, replace(address_name, chr(160), '') AS area,
         product_id, count(*) AS view_count
  FROM behavior_log WHERE address_name IS NOT NULL AND event_type = 'view' GROUP BY 1, 2, 3)
SELECT *, row_number() OVER (PARTITION BY day, area ORDER BY view_count DESC, product_id ASC NULLS LAST) AS rank
FROM c QUALIFY rank <= 3
