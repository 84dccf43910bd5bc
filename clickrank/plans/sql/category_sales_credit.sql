-- Sales of each category, and its equal share of the sales whose buyers viewed it in the seven days before.
WITH sales AS (
  SELECT row_number() OVER () AS sale, user_id, event_time, category_id, price FROM behavior_log WHERE event_type = 'purchase' AND price IS NOT NULL),
sources AS (
  SELECT DISTINCT s.sale, v.category_id AS source FROM sales s JOIN behavior_log v
    ON v.user_id = s.user_id AND v.event_type = 'view' AND v.category_id IS NOT NULL AND v.event_time BETWEEN s.event_time - INTERVAL 7 DAY AND s.event_time),
sized AS (SELECT sale, count(*) AS n FROM sources GROUP BY sale),
parts AS (
  SELECT category_id, price AS sold, CASE WHEN n IS NULL THEN price ELSE 0 END AS credited, 0 AS led FROM sales LEFT JOIN sized USING (sale)
  UNION ALL
  SELECT source, 0, price / n, CASE WHEN source IS DISTINCT FROM category_id THEN 1 ELSE 0 END FROM sales JOIN sources USING (sale) JOIN sized USING (sale))
SELECT category_id, sum(sold)::DOUBLE AS sold_revenue, sum(credited)::DOUBLE AS credited_revenue, sum(led)::BIGINT AS led_sales FROM parts GROUP BY category_id
