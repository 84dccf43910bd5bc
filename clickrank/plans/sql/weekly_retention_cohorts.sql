-- Weekly cohorts by first activity and their activity in later weeks.
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', timezone('UTC', event_time)) AS DATE) AS week FROM behavior_log),
c AS (SELECT user_id, min(week) AS cohort_week FROM uw GROUP BY 1),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT c.cohort_week, CAST((uw.week - c.cohort_week) / 7 AS INTEGER) AS week_offset, s.cohort_size,
       count(*) AS active_users
FROM uw JOIN c USING (user_id) JOIN s USING (cohort_week) GROUP BY 1, 2, 3
