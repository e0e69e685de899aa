WITH sessions AS (
    SELECT *, (SELECT count(*) FROM user_info u WHERE u.user_id = s.user_id) AS profiles FROM (${session_rollup}) s
)
SELECT start_time::DATE AS start_date,
    count(*) AS session_count,
    count(*) FILTER (profiles = 0 AND user_id = -1) AS anonymous_sessions,
    count(*) FILTER (profiles = 0 AND user_id <> -1) AS unknown_user_sessions,
    count(*) FILTER (profiles > 1) AS multiplied_sessions,
    sum(profiles)::BIGINT AS counted_sessions
FROM sessions
GROUP BY ALL
