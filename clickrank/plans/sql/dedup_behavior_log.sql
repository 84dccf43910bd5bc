-- Distinct event rows with their number of copies.
SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, address_name, arrival_time, count(*) AS copies
FROM behavior_log GROUP BY ALL
