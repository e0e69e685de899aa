WITH spans AS (
    SELECT *, count(*) OVER (
        PARTITION BY session_id ORDER BY ts RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING
    ) AS burst
    FROM (${session_actions})
)
SELECT session_id, coalesce(min(nullif(user_id, -1)), -1) AS user_id, count(*) AS step_length,
    max(burst) AS peak_actions, first(ts ORDER BY burst DESC, ts) AS peak_start
FROM spans
GROUP BY session_id
HAVING peak_actions >= 30
