-- Each category's share of all views.
SELECT category_id, count(*) AS view_count,
       count(*) / sum(count(*)) OVER () AS share
FROM behavior_log WHERE event_type = 'view' GROUP BY category_id
