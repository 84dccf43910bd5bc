-- Area top 3 keeping products tied at the cut.
WITH c AS (
  SELECT replace(address_name, chr(160), '') AS area, product_id, count(*) AS view_count
  FROM behavior_log WHERE address_name IS NOT NULL AND event_type = 'view' GROUP BY 1, 2)
SELECT *, rank() OVER (PARTITION BY area ORDER BY view_count DESC) AS rank
FROM c QUALIFY rank <= 3
