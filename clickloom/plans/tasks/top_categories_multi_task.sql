WITH actions AS (
    SELECT taskid AS grouping_key, a.*
    FROM (${sessions_filtered_by_task})
    JOIN (${usable_tasks}) USING (taskid)
    JOIN (${session_actions}) a USING (session_id)
    WHERE date BETWEEN start_date AND end_date
)
SELECT grouping_key AS taskid, * EXCLUDE (grouping_key) FROM (${category_ranking})
