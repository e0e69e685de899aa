WITH RECURSIVE logins AS (SELECT DISTINCT session_id, user_id FROM user_visit_action WHERE user_id <> -1),
links AS (
    SELECT DISTINCT a.user_id AS near, b.user_id AS far
    FROM logins a JOIN logins b USING (session_id)
    WHERE session_id <> ''
),
reach (user_id, reached) AS (
    SELECT DISTINCT user_id, user_id FROM logins
    UNION
    SELECT user_id, far FROM reach JOIN links ON near = reached
)
SELECT user_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY user_id
