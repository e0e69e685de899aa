WITH sessions AS (${session_rollup}),
starts AS (
    SELECT s.start_time, count(*) AS open_sessions
    FROM sessions s JOIN sessions other ON s.start_time BETWEEN other.start_time AND other.end_time
    GROUP BY s.session_id, s.start_time
)
SELECT date_trunc('hour', start_time) AS hour_start, count(*) AS started_sessions, max(open_sessions) AS peak_sessions,
    first(start_time ORDER BY open_sessions DESC, start_time) AS peak_time
FROM starts
GROUP BY hour_start
