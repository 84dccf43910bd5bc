-- Glued area+product keys shared by several distinct pairs.
WITH p AS (
  SELECT DISTINCT replace(address_name, chr(160), '') AS area, product_id
  FROM behavior_log WHERE address_name IS NOT NULL AND event_type = 'view' AND product_id IS NOT NULL)
SELECT area || product_id AS row_key, count(*) AS pair_count, list_sort(list(area)) AS areas
FROM p GROUP BY 1 HAVING count(*) >= 2
