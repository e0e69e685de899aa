SELECT ts::DATE AS action_date, page_id AS from_page, to_page, ${step_conversion}
FROM (SELECT *, page_id + 1 AS to_page FROM (${page_moves}))
WHERE page_id BETWEEN 1 AND 6
GROUP BY action_date, page_id, to_page
