SELECT session_id, ts, page_id,
    lag(page_id) OVER timeline AS previous_page,
    lead(page_id) OVER timeline AS next_page,
    date_diff('second', ts, lead(ts) OVER timeline) AS dwell,
    row_number() OVER timeline AS step_no
FROM (${session_actions})
WINDOW timeline AS (PARTITION BY session_id ORDER BY ts, page_id)
