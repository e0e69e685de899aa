WITH walks AS (
    SELECT session_id,
        list(page_id) OVER (PARTITION BY session_id ORDER BY step_no ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING) AS pages
    FROM (${page_moves})
    WHERE page_id IS DISTINCT FROM previous_page
)
SELECT (row_number() OVER (ORDER BY count(DISTINCT session_id) DESC, pages))::INT AS path_rank,
    array_to_string(pages, ',') AS page_path, count(DISTINCT session_id) AS session_count, count(*) AS walk_count
FROM walks
WHERE len(pages) = 4
GROUP BY pages
QUALIFY path_rank <= 100
