SELECT *
FROM (SELECT session_id, ${session_measures} FROM (${default_task_actions}) GROUP BY session_id)
JOIN (SELECT user_id, count(*) AS match_count FROM user_info WHERE age BETWEEN 20 AND 50 GROUP BY ALL) USING (user_id)
