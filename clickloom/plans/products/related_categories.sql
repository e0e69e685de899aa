WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS sessions
    FROM (
        SELECT DISTINCT session_id, click_category_id AS id
        FROM user_visit_action
        WHERE session_id <> '' AND click_category_id <> -1
    )
),
pairs AS (
    SELECT a.id AS category_id, b.id AS related_id, count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS jaccard
    FROM members a JOIN members b ON a.session_id = b.session_id AND a.id <> b.id
    GROUP BY a.id, b.id, a.sessions, b.sessions
)
SELECT category_id, related_id,
    (row_number() OVER (PARTITION BY category_id ORDER BY jaccard DESC, related_id))::INT AS related_rank,
    shared_sessions, jaccard
FROM pairs
QUALIFY related_rank <= 5
