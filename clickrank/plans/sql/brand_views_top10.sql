-- The ten most viewed brands.
SELECT brand, count(*) AS view_count,
       row_number() OVER (ORDER BY count(*) DESC, brand) AS rank
FROM behavior_log WHERE event_type = 'view' AND brand IS NOT NULL GROUP BY brand QUALIFY rank <= 10
