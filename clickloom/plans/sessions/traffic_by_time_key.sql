SELECT grain,
    CASE grain WHEN 'day' THEN strftime(ts, '%Y%m%d') WHEN 'hour' THEN strftime(ts, '%Y-%m-%d_%H')
        ELSE strftime(ts, '%Y%m%d%H%M') END AS time_key,
    count(*) AS action_count,
    count(DISTINCT session_id) AS session_count,
    strftime(min(ts), '%Y-%m-%d %H:%M:%S') AS first_time,
    strftime(max(ts), '%Y-%m-%d %H:%M:%S') AS last_time
FROM (SELECT *, unnest(['day', 'hour', 'minute']) AS grain FROM (${session_actions}))
GROUP BY grain, time_key
