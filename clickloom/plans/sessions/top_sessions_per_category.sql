SELECT 'default' AS taskid, click_category_id AS category_id, session_id, count(*) AS click_count,
    (row_number() OVER (PARTITION BY click_category_id ORDER BY count(*) DESC, session_id))::INT AS session_rank
FROM (${default_task_actions})
WHERE session_id IN (SELECT session_id FROM (${default_task_sessions}))
    AND click_category_id IN (SELECT category_id FROM (${top_categories}))
GROUP BY click_category_id, session_id
QUALIFY session_rank <= 10
