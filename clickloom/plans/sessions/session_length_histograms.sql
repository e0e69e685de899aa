WITH sessions AS (${default_task_sessions}),
counts AS (
    SELECT measure, bucket, coalesce(sum(match_count), 0)::BIGINT AS session_count,
        (SELECT nullif(sum(match_count), 0) FROM sessions) AS total
    FROM (${length_buckets})
    LEFT JOIN sessions ON if(measure = 'visit', visit_length, step_length) BETWEEN lowest AND highest
    GROUP BY measure, bucket
)
SELECT measure, bucket, session_count, coalesce((200 * session_count + total) // (2 * total) / 100, 0) AS ratio
FROM counts
