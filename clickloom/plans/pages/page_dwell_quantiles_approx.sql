SELECT page_id, n AS dwell_count,
    dwells[(50 * n + 99) // 100] AS dwell_p50,
    dwells[(90 * n + 99) // 100] AS dwell_p90,
    dwells[(99 * n + 99) // 100] AS dwell_p99
FROM (
    SELECT page_id, count(*) AS n, list(dwell ORDER BY dwell) AS dwells
    FROM (${page_moves})
    WHERE dwell IS NOT NULL
    GROUP BY page_id
)
