-- Views per category per UTC hour.
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, category_id, count(*) AS views
FROM behavior_log WHERE event_type = 'view' GROUP BY 1, 2
