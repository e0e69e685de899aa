SELECT * EXCLUDE (start_date_key, search_keywords, click_category_ids)
FROM (
    SELECT session_id, ${session_measures},
        count(DISTINCT nullif(search_keyword, '')) AS keyword_count,
        count(DISTINCT nullif(click_category_id, -1)) AS category_count,
        min(load_no) AS first_load, max(load_no) AS last_load
    FROM (
        SELECT *, CASE WHEN date < '2019-10-21' THEN 1 WHEN date < '2019-11-01' THEN 2 ELSE 3 END AS load_no
        FROM (${session_actions})
    )
    GROUP BY session_id
)
