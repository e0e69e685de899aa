WITH walks AS (
    SELECT string_agg('<' || page_id || '>', '' ORDER BY ts, page_id) AS walk
    FROM (${session_actions})
    GROUP BY session_id
),
depths AS (
    SELECT depth::INT AS depth, ['<' || page || '>' FOR page IN range(1, depth + 1)] AS pages
    FROM range(1, 8) r (depth)
)
SELECT depth,
    (SELECT count(*) FROM walks WHERE contains(walk, array_to_string(pages, ''))) AS direct_sessions,
    (SELECT count(*) FROM walks WHERE regexp_matches(walk, array_to_string(pages, '.*'))) AS detour_sessions
FROM depths
