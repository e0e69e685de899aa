WITH terms AS (
    SELECT translate(trim(search_keyword, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term,
        count(DISTINCT session_id) AS session_count
    FROM user_visit_action
    WHERE session_id <> '' AND trim(search_keyword, ' ') <> ''
    GROUP BY ALL
),
deletions AS (
    SELECT term, place, substr(term, 1, place) || substr(term, place + 2) AS shortened
    FROM (SELECT term, unnest(range(length(term))) AS place FROM terms)
),
neighbours AS (
    SELECT own.term, other.term AS correction FROM deletions own JOIN deletions other USING (place, shortened)
    UNION SELECT term, shortened FROM deletions
    UNION SELECT shortened, term FROM deletions
)
SELECT own.term, own.session_count, correction, other.session_count AS correction_sessions
FROM neighbours JOIN terms own USING (term) JOIN terms other ON other.term = correction
WHERE other.session_count >= 5 * own.session_count
QUALIFY row_number() OVER (PARTITION BY own.term ORDER BY other.session_count DESC, correction) = 1
