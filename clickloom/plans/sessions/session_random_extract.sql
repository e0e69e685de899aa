WITH placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY date_trunc('hour', start_time) ORDER BY md5(session_id || '|42')) AS place,
        count(*) OVER (PARTITION BY date_trunc('hour', start_time)) AS in_hour,
        count(*) OVER (PARTITION BY start_time::DATE) AS in_day
    FROM (${default_task_sessions})
)
SELECT 'default' AS taskid, session_id, strftime(start_time, '%Y-%m-%d %H:%M:%S') AS start_time,
    search_keywords, click_category_ids
FROM placed
WHERE place <= (10 * in_hour + in_day - 1) // in_day
