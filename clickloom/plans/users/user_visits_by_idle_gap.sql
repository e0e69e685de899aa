WITH marked AS (
    SELECT *, (ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) <= INTERVAL 1800 SECONDS) IS NOT TRUE AS opens
    FROM (${user_actions})
)
SELECT user_id, visit_no, min(ts) AS start_time, max(ts) AS end_time, count(*) AS step_length,
    count(DISTINCT nullif(session_id, '')) AS session_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts) AS visit_no FROM marked)
GROUP BY user_id, visit_no
