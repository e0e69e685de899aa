WITH days AS (
    SELECT *, min(day) OVER (PARTITION BY user_id) AS first_day
    FROM (SELECT DISTINCT user_id, ts::DATE AS day FROM (${user_actions}))
)
SELECT action_date,
    count(DISTINCT user_id) FILTER (day = action_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > action_date - 7) AS users_7d,
    count(DISTINCT user_id) AS users_28d,
    count(DISTINCT user_id) FILTER (first_day = action_date) AS new_users
FROM (SELECT DISTINCT day AS action_date FROM days) JOIN days ON day BETWEEN action_date - 27 AND action_date
GROUP BY action_date
