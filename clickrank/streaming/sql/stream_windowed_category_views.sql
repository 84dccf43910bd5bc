-- Ten-minute view windows per category, rows over two hours late excluded.
SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', event_time)) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, timezone('UTC', event_time)) + INTERVAL 10 MINUTE AS window_end,
       category_id, count(*) AS views
FROM behavior_log
WHERE event_type = 'view' AND NOT (arrival_time > event_time + INTERVAL 2 HOUR)
GROUP BY 1, 2, 3
