-- Most frequent non-null category, code and brand of each product, and its latest non-null price.
WITH b AS (SELECT * FROM behavior_log WHERE product_id IS NOT NULL),
cat AS (SELECT product_id, category_id FROM b WHERE category_id IS NOT NULL GROUP BY product_id, category_id
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category_id) = 1),
code AS (SELECT product_id, category_code FROM b WHERE category_code IS NOT NULL GROUP BY product_id, category_code
         QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, category_code) = 1),
brands AS (SELECT product_id, brand FROM b WHERE brand IS NOT NULL GROUP BY product_id, brand
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY count(*) DESC, brand) = 1),
prices AS (SELECT product_id, price FROM b WHERE price IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY event_time DESC, arrival_time DESC, price DESC) = 1)
SELECT product_id, category_id, category_code, brand, price
FROM (SELECT DISTINCT product_id FROM b) LEFT JOIN cat USING (product_id) LEFT JOIN code USING (product_id)
LEFT JOIN brands USING (product_id) LEFT JOIN prices USING (product_id)
