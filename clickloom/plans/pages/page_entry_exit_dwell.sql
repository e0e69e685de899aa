SELECT page_id, count(*) AS view_count,
    count(*) FILTER (previous_page IS NULL) AS entry_count,
    count(*) FILTER (next_page IS NULL) AS exit_count,
    count(*) FILTER (previous_page IS NULL AND next_page IS NULL) AS bounce_count,
    avg(dwell) AS mean_dwell_seconds
FROM (${page_moves})
GROUP BY page_id
