-- Events and purchases along the dotted category path.
WITH r AS (
  SELECT split_part(category_code, '.', 1) AS level1,
         array_to_string(string_split(category_code, '.')[1:2], '.') AS level2,
         category_code, event_type
  FROM behavior_log WHERE category_code IS NOT NULL)
SELECT CAST(3 - bit_count(CAST(grouping(level1, level2, category_code) AS INTEGER)) AS INTEGER) AS depth,
       level1, level2, category_code, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'purchase') AS purchases
FROM r GROUP BY ROLLUP (level1, level2, category_code)
