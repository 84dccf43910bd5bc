-- Active, new and returning shoppers per day.
WITH ud AS (SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM behavior_log),
f AS (SELECT user_id, min(day) AS first_day FROM ud GROUP BY 1)
SELECT day, count(*) AS active_users, count(*) FILTER (WHERE day = first_day) AS new_users,
       count(*) - count(*) FILTER (WHERE day = first_day) AS returning_users
FROM ud JOIN f USING (user_id) GROUP BY day
