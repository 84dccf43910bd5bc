-- Top 3 most viewed products per area (all no-break spaces removed from the area).
WITH c AS (
  SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
  FROM behavior_log WHERE address_name IS NOT NULL AND event_type = 'view' GROUP BY 1, 2)
SELECT *, row_number() OVER (PARTITION BY area ORDER BY view_count DESC, product_id ASC NULLS LAST) AS rank
FROM c QUALIFY rank <= 3
