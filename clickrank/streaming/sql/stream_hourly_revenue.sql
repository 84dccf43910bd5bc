-- Hourly purchases and revenue, rows over two hours late excluded.
SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour_start, count(*) AS purchases, sum(price) AS revenue
FROM behavior_log
WHERE event_type = 'purchase' AND NOT (arrival_time > event_time + INTERVAL 2 HOUR)
GROUP BY 1
