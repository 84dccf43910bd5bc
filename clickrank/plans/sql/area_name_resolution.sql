-- Each raw area name with the known area that it is or continues.
WITH n AS (
  SELECT address_name, trim(replace(replace(address_name, chr(160) || '+', ''), chr(160), ''), ' ') AS cleaned, count(*) AS rows
  FROM behavior_log WHERE address_name IS NOT NULL GROUP BY address_name),
known AS (
  SELECT cleaned AS area FROM n WHERE cleaned <> '' GROUP BY cleaned HAVING 1000 * sum(rows) >= (SELECT sum(rows) FROM n))
SELECT address_name, rows, coalesce(
  (SELECT arg_max(area, length(area)) FROM known WHERE cleaned = area OR starts_with(cleaned, area || ' ')), cleaned) AS area
FROM n
