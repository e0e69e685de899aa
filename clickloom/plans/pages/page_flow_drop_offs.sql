WITH moves AS (
    SELECT page_id, lead(page_id) OVER (PARTITION BY session_id ORDER BY ts, page_id) AS next_page
    FROM (${default_task_actions})
)
SELECT page_id::INT AS step_no, page_id AS from_page, page_id + 1 AS to_page,
    (row_number() OVER (PARTITION BY page_id ORDER BY count(*) DESC, next_page NULLS FIRST))::INT AS drop_off_rank,
    next_page, count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY page_id) AS share
FROM moves
WHERE page_id BETWEEN 1 AND 6 AND next_page IS DISTINCT FROM page_id + 1
GROUP BY page_id, next_page
QUALIFY drop_off_rank <= 3
