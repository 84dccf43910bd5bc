-- Late and clock-ahead rows per arrival day.
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS day, count(*) AS rows,
       count(*) FILTER (WHERE arrival_time > event_time + INTERVAL 1 HOUR) AS late_rows,
       count(*) FILTER (WHERE event_time > arrival_time) AS ahead_rows,
       max((epoch_us(arrival_time) - epoch_us(event_time)) / 1e6)::DOUBLE AS max_delay_seconds
FROM behavior_log GROUP BY 1
