WITH moves AS (${page_moves}),
views AS (SELECT page_id, count(*) AS view_count FROM moves GROUP BY ALL)
SELECT page_id AS from_page, next_page AS to_page, count(*) AS move_count, count(DISTINCT session_id) AS session_count,
    count(*) / view_count AS conversion_rate
FROM moves JOIN views USING (page_id)
WHERE next_page IS NOT NULL
GROUP BY page_id, next_page, view_count
