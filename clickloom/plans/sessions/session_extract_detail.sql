SELECT 'default' AS taskid, * EXCLUDE (date, city_id, ts)
FROM (${default_task_actions})
WHERE session_id IN (SELECT session_id FROM (${session_random_extract}))
