SELECT keyword, next_keyword, count(*) AS refinement_count, count(next_clicks) AS clicked_count
FROM (
    SELECT keyword, clicks, lead(keyword) OVER timeline AS next_keyword, lead(clicks) OVER timeline AS next_clicks,
        date_diff('second', ts, lead(ts) OVER timeline) AS pause
    FROM (${search_outcomes})
    WINDOW timeline AS (PARTITION BY session_id ORDER BY ts, keyword)
)
WHERE clicks IS NULL AND next_keyword <> keyword AND pause BETWEEN 1 AND 120
GROUP BY keyword, next_keyword
